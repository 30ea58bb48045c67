"""Date and time expressions, all free of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month-first invoice times as the shop writes them: M/d/yyyy H:mm with
# optional seconds, leading zeros optional; after a mark.
_INVOICE_TIME = r"^!(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}:\d{2}(?::\d{2})?)$"
# A sale date written exactly as yyyy-MM-dd.
_ISO_DATE = r"^(\d{4})-(\d{2})-(\d{2})$"


def invoice_time(text: Column) -> Column:
    """Read ``M/d/yyyy H:mm[:ss]`` as TIMESTAMP_NTZ; NULL when it is not such a time.

    The date part is reordered to ``yyyy-M-d`` and the text is cast, so the value
    is wall-clock time that never passes through a time zone; impossible dates such
    as 2/30 give NULL. The same replacement checks the pattern: other text keeps the
    mark put before it, which no time starts with.
    """
    reordered = F.regexp_replace(F.concat(F.lit("!"), text), _INVOICE_TIME, "$3-$1-$2 $4")
    return reordered.try_cast("timestamp_ntz")


def invoice_time_or_fail(text: Column) -> Column:
    """Like :func:`invoice_time`, but text that is not an invoice time fails the job."""
    failure = F.raise_error(F.concat(F.lit("unreadable InvoiceDate: '"), text, F.lit("'")))
    return F.when(text.isNotNull(), F.coalesce(invoice_time(text), failure.cast("timestamp_ntz")))


def iso_date(text: Column) -> Column:
    """DATE for text that is exactly ``yyyy-MM-dd`` naming a real day, else NULL."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def elapsed_days(later: Column, earlier: Column) -> Column:
    """Whole 24-hour spans from ``earlier`` to ``later``, rounded down, as BIGINT.

    Midnights do not count: 23:59 to 00:00 the next day is 0. Subtracting two
    TIMESTAMP_NTZ values gives a day-time interval whose DAY field is exactly that.
    """
    return F.extract(F.lit("DAY"), later - earlier).cast("bigint")
