"""Warehouse target schemas and the specs that load the switch's tables into them."""

from __future__ import annotations

from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from ledgerflow.operators.conform import LoadSpec
from ledgerflow.sources.schemas import SWITCH_TXNS, fields_of

# The narrow transaction target, in the warehouse's column order.
NARROW = fields_of(
    "department_table_id bigint, issuer_institution_id string,"
    " issuer_institution_name string, issuer_country_code string, pan string,"
    " account_currency string, merchant_id string, terminal_id string, channel string,"
    " transaction_type string, transaction_status boolean, rrn string, department string,"
    " id bigint, status_code string, settlement_status string, transaction_date string,"
    " merchant_name string, terminal_owner string, charged_back_or_disputed string,"
    " domestic_or_foreign string, row_num string, acquirer_institution_id string,"
    " acquirer_institution_name string, acquirer_country_code string,"
    " channel_secondary string"
)

# Source column -> narrow target column.
NARROW_MAPPING = {
    "id": "department_table_id",
    "institution": "issuer_institution_id",
    "beneficiarybank": "issuer_institution_name",
    "country": "issuer_country_code",
    "uan": "pan",
    "currency": "account_currency",
    "merchantid": "merchant_id",
    "terminalid": "terminal_id",
    "channel": "channel",
    "transactiontype": "transaction_type",
    "issuccessful": "transaction_status",
    "rrn": "rrn",
}

# Source column -> wide target column, for the columns the wide load renames.
# The target keeps its own spellings (aquirer_terminal_id, account_curreny).
WIDE_RENAMES = {
    "id": "department_table_id",
    "institution": "issuer_institution_name",
    "beneficiarybank": "beneficiary_bank",
    "country": "acquirer_country",
    "uan": "pan",
    "merchantid": "merchant_id",
    "terminalid": "aquirer_terminal_id",
    "transactiontype": "transaction_type",
    "issuccessful": "transaction_status",
    "initiated": "transaction_time",
    "beneficiaryname": "beneficiary_name",
    "creditcode": "credit_code",
    "creditroute": "credit_route",
    "debitroute": "debit_route",
    "debitcode": "debit_code",
    "superagentcode": "super_agent_code",
    "agentcode": "agent_code",
    "agentid": "agent_id",
    "subagentcommission": "sub_agent_commission",
    "superagentcommission": "super_agent_commission",
    "ispaymentrequest": "is_payment_request",
    "holderid": "holder_id",
    "referencetrxid": "reference_trx_id",
    "beneficiaryuan": "beneficiary_uan",
    "terminaldate": "terminal_date",
    "accesslogid": "accesslog_id",
    "productcode": "product_code",
    "proccode": "proc_code",
    "reversalreason": "reversal_reason",
    "reversedtransactionid": "reversed_transaction_id",
    "isreversal": "is_reversal",
    "reversaldate": "reversal_date",
    "actualdate": "actual_date",
    "requestid": "request_id",
    "reversaltransactionid": "reversal_transaction_id",
    "completionurl": "completion_url",
    "isoffline": "is_offline",
    "senderaccount": "sender_account",
    "senderbank": "sender_bank",
    "sendername": "sender_name",
    "authorizationref": "authorization_ref",
    "merchantaccount": "merchant_account",
    "merchantfee": "merchant_fee",
    "totalamount": "total_amount",
    "statuscode": "status_code",
}

# Wide target columns that are always null.
WIDE_NULLS = [
    "secondary_channel", "acquirer_ps_name", "acquirer_institution_id", "acquirer_term_state",
    "acquirer_term_city", "term_owner", "term_entry_caps", "from_account", "to_account",
    "to_date_", "from_date", "bonus", "error", "proc_duration", "auth_duration",
    "transaction_number", "card_type", "curreny_orig", "tran_category",
]

# Wide target columns that repeat another source column.
WIDE_COPIES = {"account_curreny": "currency", "issuer_country": "country"}

# Times the wide load writes as text; initiated is kept as a timestamp cut to seconds.
WIDE_TIME_TEXT = ("terminaldate", "actualdate", "reversaldate", "completed")


def _wide_target():
    fields = []
    for f in SWITCH_TXNS.fields:
        name = WIDE_RENAMES.get(f.name, f.name)
        if f.name in WIDE_TIME_TEXT:
            dtype = StringType()
        elif f.name == "initiated":
            dtype = TimestampNTZType()
        else:
            dtype = f.dataType
        fields.append(StructField(name, dtype, True))
    fields.append(StructField("department", StringType(), True))
    fields.append(StructField("account_curreny", StringType(), True))
    fields.append(StructField("issuer_country", StringType(), True))
    fields.extend(StructField(n, StringType(), True) for n in WIDE_NULLS)
    return StructType(fields)


WIDE = _wide_target()

# The shared holder-and-tag target, in the warehouse's column order.
HOLDERTAGS = fields_of(
    "phone string, created string, ispremium boolean, isverified1 boolean, email string,"
    " firstname string, lastname string, middlename string, address string, city string,"
    " state string, nationality string, sex string, marriage string, profession string,"
    " occupation string, bvn string, birthday string, premiumactivated string,"
    " accountid string, isagent boolean, isverified2 boolean, nin string, holderid bigint,"
    " isactive boolean, isprepaid boolean, prepaidaccountid string, isdebit boolean,"
    " bankaccount string, pin string, pinstreak int, status string, branch string,"
    " onlineprofile string, offlineprofile string, institution string, agentid string,"
    " recurringsubscriptionfee money, tagstatus string, activationdate string,"
    " lastpaymentdate string, nextpaymentdate string, subtype string,"
    " subscriptiontransactionid string, activationtransactionid string, nickname string,"
    " verificationaccesstime string, verificationcomment string, selectcount int,"
    " verifier string, isverified boolean, agentcode string,"
    " pendforadditionalaccount boolean, isdefault boolean, channel string,"
    " recomputed boolean, department string, schema_type string"
)

HOLDER_COLUMNS = [
    "phone", "email", "firstname", "lastname", "middlename", "address", "city", "state",
    "nationality", "sex", "marriage", "profession", "occupation", "bvn", "birthday",
    "ispremium", "premiumactivated", "accountid", "created", "isagent", "isverified2",
    "isverified1", "nin",
]

TAG_COLUMNS = [
    "holderphone", "holderid", "isactive", "isprepaid", "prepaidaccountid", "isdebit",
    "ispremium", "bankaccount", "pin", "pinstreak", "status", "created", "branch",
    "onlineprofile", "offlineprofile", "institution", "agentid", "recurringsubscriptionfee",
    "tagstatus", "activationdate", "lastpaymentdate", "nextpaymentdate", "subtype",
    "subscriptiontransactionid", "activationtransactionid", "nickname",
    "verificationaccesstime", "verificationcomment", "selectcount", "verifier",
    "isverified", "isverified1", "agentcode", "pendforadditionalaccount", "isdefault",
    "channel", "recomputed",
]

NARROW_SPEC = LoadSpec(
    name="transactions_narrow",
    mapping=NARROW_MAPPING,
    target=NARROW,
    key="id",
)

WIDE_SPEC = LoadSpec(
    name="transactions_wide",
    mapping={f.name: WIDE_RENAMES.get(f.name, f.name) for f in SWITCH_TXNS.fields},
    target=WIDE,
    key="id",
    time_column="initiated",
    copies=WIDE_COPIES,
    time_text=WIDE_TIME_TEXT,
    time_floor=("initiated",),
    constants={"department": "bespoke"},
)

HOLDER_SPEC = LoadSpec(
    name="holders",
    mapping={c: c for c in HOLDER_COLUMNS},
    target=HOLDERTAGS,
    key="id",
    time_column="created",
    time_text=("created", "premiumactivated"),
    date_text=("birthday",),
    constants={"department": "holder", "schema_type": "holder"},
)

TAG_SPEC = LoadSpec(
    name="tags",
    mapping={c: ("phone" if c == "holderphone" else c) for c in TAG_COLUMNS},
    target=HOLDERTAGS,
    key="id",
    time_column="created",
    time_text=("created", "lastpaymentdate", "nextpaymentdate", "activationdate",
               "verificationaccesstime"),
    constants={"department": "tag", "schema_type": "tag"},
)
