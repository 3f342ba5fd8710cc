"""Column layouts of the incident feed, the incident table and the account store.

The incident feed arrives as 22 text columns in a fixed order. The incident table
keeps that order and those names, parses ``year`` to INT and
``number_of_users_affected`` to BIGINT, and copies every other column unchanged.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 22 incident columns, in feed order, lower-cased.
INCIDENT_COLUMNS = [
    "year",
    "organisation",
    "critical_industry",
    "organisation_size",
    "sector",
    "country",
    "improper_network_segmentation",
    "inappropriate_remote_access",
    "absence_of_encryption",
    "restructuring_after_attack",
    "ransom_paid",
    "number_of_users_affected",
    "attack_type",
    "attacker",
    "attack_vector",
    "names_exposed",
    "address_leaked",
    "pii_exposed",
    "credit_card_details_leaked",
    "ssn_taxid_leaked",
    "subsequent_fraudulent_use_of_data",
    "summary",
]

# The two columns the load parses; every other column stays text.
PARSED_TYPES = {"year": T.IntegerType(), "number_of_users_affected": T.LongType()}

# Flags that say which kinds of personal data leaked.
EXPOSURE_FLAGS = [
    "names_exposed",
    "address_leaked",
    "pii_exposed",
    "credit_card_details_leaked",
    "ssn_taxid_leaked",
]

RAW_INCIDENT_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in INCIDENT_COLUMNS]
)

INCIDENT_SCHEMA = T.StructType(
    [
        T.StructField(name, PARSED_TYPES.get(name, T.StringType()), True)
        for name in INCIDENT_COLUMNS
    ]
)

ACCOUNT_COLUMNS = [
    "user_id",
    "first_name",
    "last_name",
    "role",
    "login",
    "password_hash",
    "created_at",
]

ACCOUNT_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType(), False),
        T.StructField("first_name", T.StringType(), True),
        T.StructField("last_name", T.StringType(), True),
        T.StructField("role", T.StringType(), True),
        T.StructField("login", T.StringType(), True),
        T.StructField("password_hash", T.StringType(), True),
        T.StructField("created_at", T.TimestampType(), True),
    ]
)

# A signup request table, as Spark DDL.
SIGNUP_SCHEMA = (
    "request_id bigint, first_name string, last_name string, role string, password string, requested_at timestamp"
)

# Roles an account may hold, compared exactly.
ROLES = ["Admin", "User"]
