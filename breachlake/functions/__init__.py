"""Column expressions shared by the operators: text parsing and account rules."""

from breachlake.functions.accounts import (
    attempt_digest,
    attempt_login,
    derive_login,
    password_digest,
    request_login_key,
    signup_errors,
    signup_valid,
)
from breachlake.functions.text import (
    day_utc,
    hour_start_utc,
    is_blank,
    is_known,
    is_padded,
    is_unparsed,
    parse_user_count,
    parse_whole_number,
    parse_year,
    strip_outer_control,
)

__all__ = [
    "attempt_digest",
    "attempt_login",
    "day_utc",
    "derive_login",
    "hour_start_utc",
    "is_blank",
    "is_known",
    "is_padded",
    "is_unparsed",
    "parse_user_count",
    "parse_whole_number",
    "parse_year",
    "password_digest",
    "request_login_key",
    "signup_errors",
    "signup_valid",
    "strip_outer_control",
]
