"""Declared schemas of the source tables.

Reading with a declared schema skips inference and fails fast when an
extract drifts from the schema the source system declares.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)


def fields_of(spec: str) -> StructType:
    """Build a schema from 'name type' pairs separated by commas."""
    types = {
        "bigint": LongType(), "int": IntegerType(), "string": StringType(),
        "boolean": BooleanType(), "date": DateType(), "timestamp": TimestampNTZType(),
        "money": MONEY,
    }
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(StructField(name, types[kind], True))
    return StructType(fields)


# The switch's transaction table, column order as in the source.
SWITCH_TXNS = fields_of(
    "id bigint, institution string, beneficiarybank string, country string, uan string,"
    " currency string, merchantid string, terminalid string, channel string,"
    " transactiontype string, issuccessful boolean, rrn string, initiated timestamp,"
    " beneficiaryname string, creditcode string, creditroute string, debitroute string,"
    " ussd_network string, debitcode string, superagentcode string, agentcode string,"
    " agentid string, subagentcommission money, superagentcommission money,"
    " depositor string, receipt string, ispaymentrequest boolean, holderid bigint,"
    " referencetrxid string, beneficiaryuan string, balance money, agent string,"
    " terminaldate timestamp, mcc string, accesslogid bigint, productcode string,"
    " proccode string, reversalreason string, reversedtransactionid bigint,"
    " isreversal boolean, reversaldate timestamp, actualdate timestamp, requestid string,"
    " reversaltransactionid bigint, completionurl string, acquirer string, issuer string,"
    " isoffline boolean, senderaccount string, senderbank string, sendername string,"
    " beneficiary string, narration string, ussd_fee money, completed timestamp,"
    " authorizationref string, direction string, merchantaccount string,"
    " merchantfee money, totalamount money, fee money, stan string, description string,"
    " statuscode string"
)

# Later extracts: the same columns after the order of delivery.
SWITCH_EXTRACTS = StructType(fields_of("delivery_no bigint, extract_no bigint").fields + SWITCH_TXNS.fields)

HOLDERS = fields_of(
    "id bigint, phone string, email string, firstname string, lastname string,"
    " middlename string, address string, city string, state string, nationality string,"
    " sex string, marriage string, profession string, occupation string, bvn string,"
    " birthday date, ispremium boolean, premiumactivated timestamp, accountid string,"
    " created timestamp, isagent boolean, isverified2 boolean, isverified1 boolean,"
    " nin string"
)

TAGS = fields_of(
    "id bigint, holderphone string, holderid bigint, isactive boolean, isprepaid boolean,"
    " prepaidaccountid string, isdebit boolean, ispremium boolean, bankaccount string,"
    " pin string, pinstreak int, status string, created timestamp, branch string,"
    " onlineprofile string, offlineprofile string, institution string, agentid string,"
    " recurringsubscriptionfee money, tagstatus string, activationdate timestamp,"
    " lastpaymentdate timestamp, nextpaymentdate timestamp, subtype string,"
    " subscriptiontransactionid string, activationtransactionid string, nickname string,"
    " verificationaccesstime timestamp, verificationcomment string, selectcount int,"
    " verifier string, isverified boolean, isverified1 boolean, agentcode string,"
    " pendforadditionalaccount boolean, isdefault boolean, channel string,"
    " recomputed boolean"
)

PURCHASE_LINES = fields_of(
    "line_no bigint, customer_name string, food_name string, day date, budget money,"
    " price money, age int, is_member string, item_type string"
)

PROCESS_RECORDS = fields_of("rec_id bigint, script_name string, record bigint")

SOURCE_SCHEMAS = {
    "switch_txns": SWITCH_TXNS,
    "switch_extracts": SWITCH_EXTRACTS,
    "holders": HOLDERS,
    "tags": TAGS,
    "purchase_lines": PURCHASE_LINES,
    "process_records": PROCESS_RECORDS,
}
