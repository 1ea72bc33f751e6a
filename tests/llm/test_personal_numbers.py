"""Pseudonyms of national numbers, and of long texts. All personal data here is made up."""

import re
import time

import pytest

from ledgerflow.llm.pseudonyms import pseudonymised


def replaced(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    return [row.text for row in sorted(pseudonymised(docs, "key").collect())]


def remainder(account):
    account = account.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in account[4:] + account[:4])) % 97


def test_national_phone_numbers(spark):
    texts = ["(212) 555-0100", "+1 (212) 555-0100", "212-555-0100", "212.555.0100", "030 1234 5678", "+49 30 1234 5678", "(030) 1234-5678"]
    new = replaced(spark, texts)
    digits = [re.sub(r"\D", "", text) for text in new]
    assert [re.sub(r"\d", "0", text) for text in new] == [re.sub(r"\d", "0", text) for text in texts]
    assert digits[0] != "2125550100" and {"1" + digits[n] for n in (0, 2, 3)} == {digits[1]}
    assert digits[4] == digits[6] == "0" + digits[5][2:]


def test_social_security_numbers(spark):
    texts = [f"{area:03}-{group:02}-{serial:04}" for area in (1, 665, 667, 899) for group in (1, 99) for serial in (1, 5000, 9999)]
    new = replaced(spark, [*texts, "666-12-3456", "000-12-3456", "123-00-4567"])
    assert new[len(texts):] == ["666-12-3456", "000-12-3456", "123-00-4567"]
    assert len(set(new)) == len(new) and not set(texts) & set(new)
    assert all(re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", text) for text in new[:len(texts)])


def test_ibans(spark):
    # Published examples of the format.
    accounts = ["DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32", "BE68 5390 0754 7034", "MT84MALT011000012345MTLCAST001S"]
    new = replaced(spark, [*accounts, accounts[0].replace(" ", ""), accounts[2] + " 12 euros", "DE88 3704 0044 0532 0130 00"])
    for old, account in zip(accounts, new):
        assert account != old and remainder(account) == 1 and re.sub(r"\d", "0", account) == re.sub(r"\d", "0", old)
    assert new[4] == new[0].replace(" ", "") and new[5] == new[2] + " 12 euros" and new[6] == "DE88 3704 0044 0532 0130 00"


def test_mail_addresses_and_long_unbroken_text(spark):
    start = time.monotonic()
    blobs = ["ab1." * 250_000, "a" * 1_000_000, "a@" * 500_000]
    listed = "é jo.doe@mail.example.org\n" * 300
    new = replaced(spark, ["Write to ...jo.doe@mail.example.org, or Jo.Doe@mail.example.org.", "...@example.org", *blobs, listed])
    assert time.monotonic() - start < 60
    names = re.findall(r"user\d{18}@mail\.example\.org", new[0])
    assert new[0] == f"Write to ...{names[0]}, or {names[0]}." and new[1:5] == ["...@example.org", *blobs]
    assert new[5] == f"é {names[0]}\n" * 300


def test_empty_tables_and_missing_keys(spark):
    docs = spark.createDataFrame([], "doc_id int, text string, spans string, new string")
    assert pseudonymised(docs, "key").collect() == []
    with pytest.raises(ValueError):
        pseudonymised(docs, "")
