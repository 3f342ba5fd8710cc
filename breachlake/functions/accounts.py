"""Column expressions for the account rules: logins, digests and validation.

The rules come from the account store this library replaces:

* a login is the first three characters of the last name followed by the first
  three of the first name, lower-cased; nothing checks for collisions;
* the stored password digest is the unsalted SHA-256 of the UTF-8 password in
  lower-case hex with its leading zeros removed. It is kept only so that stored
  digests keep matching; it is a compatibility format, not safe password storage;
* names need at least 3 characters, passwords at least 8, and the role must be
  exactly 'Admin' or 'User'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from breachlake.functions.text import strip_outer_control
from breachlake.schema import ROLES

MIN_NAME_LENGTH = 3
MIN_PASSWORD_LENGTH = 8
LOGIN_PART_LENGTH = 3


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def derive_login(first_name: Column | str = "first_name", last_name: Column | str = "last_name") -> Column:
    """Lower-cased first 3 code points of the last name, then of the first name.

    Shorter names contribute what they have; NULL in either name gives NULL.
    """
    return F.lower(
        F.concat(
            F.substring(_col(last_name), 1, LOGIN_PART_LENGTH),
            F.substring(_col(first_name), 1, LOGIN_PART_LENGTH),
        )
    )


def password_digest(password: Column | str = "password") -> Column:
    """SHA-256 of the UTF-8 password as lower-case hex, leading '0's removed."""
    return F.regexp_replace(F.sha2(_col(password), 256), "^0+", "")


def digest_bytes(digest: Column | str) -> Column:
    """The 32 bytes that a digest's text stands for: half as much to shuffle. NULL for a text that is no digest."""
    is_digest = _col(digest).rlike(r"^([1-9a-f][0-9a-f]{0,63})?\z")
    return F.when(is_digest, F.unhex(F.lpad(_col(digest), 64, "0")))


def name_ok(c: Column | str) -> Column:
    """NULL fails, as does a name of fewer than 3 code points; nothing is trimmed."""
    return F.coalesce(F.length(_col(c)) >= MIN_NAME_LENGTH, F.lit(False))


def role_ok(c: Column | str) -> Column:
    return F.coalesce(_col(c).isin(*ROLES), F.lit(False))


def password_ok(c: Column | str) -> Column:
    return F.coalesce(F.length(_col(c)) >= MIN_PASSWORD_LENGTH, F.lit(False))


def signup_errors(
    first_name: Column | str = "first_name",
    last_name: Column | str = "last_name",
    role: Column | str = "role",
    password: Column | str = "password",
) -> Column:
    """The rules a signup breaks, in rule order; an empty array when it is valid."""
    checks = [
        ("first_name", name_ok(first_name)),
        ("last_name", name_ok(last_name)),
        ("role", role_ok(role)),
        ("password", password_ok(password)),
    ]
    return F.array_compact(F.array(*[F.when(~ok, F.lit(name)) for name, ok in checks]))


def signup_valid(
    first_name: Column | str = "first_name",
    last_name: Column | str = "last_name",
    role: Column | str = "role",
    password: Column | str = "password",
) -> Column:
    return name_ok(first_name) & name_ok(last_name) & role_ok(role) & password_ok(password)


def request_login_key(login: Column | str = "login") -> Column:
    """How batch requests name an account: the login lower-cased, not trimmed."""
    return F.lower(_col(login))


def attempt_login(login: Column | str = "login") -> Column:
    """How a login attempt names an account: outer control characters removed, lower-cased."""
    return F.lower(strip_outer_control(login))


def attempt_digest(password: Column | str = "password") -> Column:
    """Digest of an attempted password after its outer control characters are removed."""
    return password_digest(strip_outer_control(password))
