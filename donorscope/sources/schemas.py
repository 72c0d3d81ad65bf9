"""Canonical table schemas, CRM field aliases and each analysis's required columns."""

from __future__ import annotations

from pyspark.sql import types as T

TABLES = ("account", "opportunity", "address", "campaign", "contact", "tracking")

_S = T.StringType()
_TS = T.TimestampNTZType()
_L = T.LongType()

# Canonical typed schema of each extract.
SCHEMAS: dict[str, T.StructType] = {
    "account": T.StructType([
        T.StructField("account_id", _S), T.StructField("account_number", _S),
        T.StructField("record_type", _S), T.StructField("first_gift_year", _S),
        T.StructField("last_close_date", _TS), T.StructField("first_close_date", _TS),
    ]),
    "opportunity": T.StructType([
        T.StructField("opportunity_id", _S), T.StructField("account_id", _S),
        T.StructField("amount", _S), T.StructField("close_date", _TS),
        T.StructField("probability", _S), T.StructField("stage_name", _S),
        T.StructField("last_modified", _TS),
    ]),
    "address": T.StructType([
        T.StructField("address_id", _S), T.StructField("account_id", _S),
        T.StructField("street", _S), T.StructField("city", _S),
        T.StructField("state", _S), T.StructField("postal_code", _S),
    ]),
    "contact": T.StructType([
        T.StructField("contact_id", _S), T.StructField("account_id", _S),
        T.StructField("gender", _S), T.StructField("last_gift_date", _TS),
        T.StructField("total_gifts", T.DecimalType(18, 2)), T.StructField("email", _S),
        T.StructField("do_not_contact", T.BooleanType()),
    ]),
    "campaign": T.StructType([
        T.StructField("campaign_id", _S), T.StructField("campaign_name", _S),
        T.StructField("num_opens", _L), T.StructField("num_clicks", _L),
        T.StructField("num_recipients", _L), T.StructField("num_unsubscribed", _L),
        T.StructField("sent_date", _TS), T.StructField("subject", _S),
        T.StructField("from_email", _S),
    ]),
    "tracking": T.StructType([
        T.StructField("campaign_id", _S), T.StructField("campaign_name", _S),
        T.StructField("contact_id", _S), T.StructField("activity", _S),
        T.StructField("activity_date", _TS), T.StructField("synced_at", _TS),
        T.StructField("email_address", _S), T.StructField("url_clicked", _S),
        T.StructField("ip_address", _S),
    ]),
}

# How the CRM export file of each extract is named; exports may carry a prefix.
EXTRACT_FILES = {
    "account": "*account.csv",
    "opportunity": "*opportunity.csv",
    "address": "*address.csv",
    "campaign": "*campaign_monitor_extract.csv",
    "contact": "*contact_extract.csv",
    "tracking": "*email_tracking_extract.csv",
}

# CRM field names (both spellings where exports differ) and the canonical column each becomes.
SOURCE_ALIASES = {
    "account": {
        "Id": "account_id",
        "npo02__LastCloseDate__c": "last_close_date",
        "RecordTypeId": "record_type",
        "Account Record Type": "record_type",
        "First_Gift_Year__c": "first_gift_year",
    },
    "opportunity": {
        "AccountId": "account_id",
        "Amount": "amount",
        "CloseDate": "close_date",
        "Probability": "probability",
    },
    "address": {
        "npsp__Household_Account__c": "account_id",
        "npsp__MailingCity__c": "city",
        "npsp__MailingState__c": "state",
    },
    "campaign": {
        "wbsendit__Campaign_ID__c": "campaign_id",
        "Name": "campaign_name",
        "wbsendit__Num_Opens__c": "num_opens",
        "wbsendit__Num_Clicks__c": "num_clicks",
        "NUM_RECIPIENTS": "num_recipients",
        "NUM_UNSUBSCRIBED": "num_unsubscribed",
    },
    "contact": {
        "Id": "contact_id",
        "ID": "contact_id",
        "goldenapp__Gender__c": "gender",
        "npo02__LastCloseDate__c": "last_gift_date",
        "npo02__TotalOppAmount__c": "total_gifts",
    },
    "tracking": {
        "wbsendit__Campaign_Id__c": "campaign_id",
        "wbsendit__Campaign_ID__c": "campaign_id",
        "Name": "campaign_name",
        "wbsendit__Contact__c": "contact_id",
        "wbsendit__Activity__c": "activity",
        "ACTIVITY_DATE": "activity_date",
    },
}

# Columns each analysis needs, by table, in canonical names.
REQUIRED_COLUMNS = {
    "persona": {
        "account": ("account_id", "last_close_date"),
        "opportunity": ("account_id", "amount", "close_date"),
        "address": ("account_id", "city", "state"),
    },
    "campaign": {
        "campaign": ("campaign_id", "campaign_name", "num_opens", "num_clicks",
                     "num_recipients", "num_unsubscribed"),
        "contact": ("contact_id", "gender", "last_gift_date", "total_gifts"),
        "tracking": ("campaign_id", "campaign_name", "contact_id", "activity"),
    },
    "church": {
        "account": ("account_id", "record_type", "first_gift_year"),
        "opportunity": ("account_id", "amount", "close_date", "probability"),
    },
}

ANALYSES = ("persona", "campaign", "church")
