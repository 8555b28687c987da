"""Reports on weak-password logins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, max_by

from wardlake.functions.lines import format_credential_line
from wardlake.operators.joins import lookup_join
from wardlake.operators.time_range import ALL_TIME, TimeRange

_ACCOUNT_KEY = ["dst_ip", "service", "username"]


def build_credential_report(
    credentials: DataFrame, time_range: TimeRange = ALL_TIME, *, reveal: bool = False
) -> DataFrame:
    """Return one ``report_line`` per finding in the range, masking passwords unless ``reveal``."""
    report_line = format_credential_line(reveal=reveal).alias("report_line")
    return time_range.filter(credentials).select("event_id", report_line)


def password_reuse(credentials: DataFrame) -> DataFrame:
    """For each weak-password account, count the accounts and hosts sharing its current password.

    The current password is the one with the highest ``row_id``. The output contains no passwords.
    """
    accounts = (
        credentials.dropna(subset=[*_ACCOUNT_KEY, "passwd"])
        .groupBy(*_ACCOUNT_KEY, "passwd")
        .agg(count("*").alias("findings"), F.max("row_id").alias("row_id"))
        .groupBy(*_ACCOUNT_KEY)
        .agg(
            F.sum("findings").alias("findings"),
            count("*").alias("passwords"),
            max_by("passwd", "row_id").alias("passwd"),
        )
    )
    reuse_counts = accounts.groupBy("passwd").agg(
        count("*").alias("sharing_accounts"),
        count_distinct("dst_ip").alias("sharing_hosts"),
    )
    return lookup_join(accounts, reuse_counts, ["passwd"]).drop("passwd")
