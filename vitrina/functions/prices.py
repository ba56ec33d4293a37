"""Price, count and number parsers for captured text.

Every parser is ANSI-safe: a value that cannot be read becomes NULL or the
documented default instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrina.functions.text import as_col, remove_all, reusable

# A plain decimal number: digits with an optional fractional part.
PLAIN_NUMBER = r"^[0-9]+(\.[0-9]+)?$"
# A plain decimal number with surrounding ASCII white space allowed.
PADDED_NUMBER = r"^\s*[0-9]+(\.[0-9]+)?\s*$"


@reusable
def plain_number(c) -> Column:
    """The text as a double when it is a plain decimal number, else NULL."""
    c = as_col(c)
    return F.when(c.rlike(PLAIN_NUMBER), c.try_cast("double"))


def _to_first_amount(c: Column) -> Column:
    """The text up to the end of its first amount, without a badge or second price after it."""
    return F.regexp_extract(c, r"^[^0-9]*[0-9][0-9.,]*", 0)


@reusable
def price_strict(c, strip: Iterable[str] = ("$", "/mes", ".", ",", "\n"), first_amount: bool = False) -> Column:
    """Remove the given substrings, trim spaces; all digits is the price, anything else 0.0.

    A badge after the price (``$410.000`` newline ``-6%``) or a UF amount leaves
    non-digits behind and so gives 0.0, as the capture jobs did. With
    ``first_amount`` the text after the first amount is ignored, so a badge does
    no harm; a UF amount still gives 0.0.
    """
    text = _to_first_amount(as_col(c)) if first_amount else as_col(c)
    t = F.trim(remove_all(text, strip))
    return F.coalesce(F.when(t.rlike("^[0-9]+$"), t.try_cast("double")), F.lit(0.0))


@reusable
def price_digits(c, first_amount: bool = False) -> Column:
    """Every ASCII digit of the text, or of its first amount only, joined into one number; none gives 0.0."""
    d = F.regexp_replace(_to_first_amount(as_col(c)) if first_amount else as_col(c), "[^0-9]", "")
    return F.coalesce(F.when(d != "", d.try_cast("double")), F.lit(0.0))


@reusable
def price_decimal_point(c, remove: Iterable[str] = ("£", ",")) -> Column:
    """Pound prices: drop the symbol and thousands commas; NULL when not a plain number."""
    t = remove_all(as_col(c), remove)
    return F.when(t.rlike(PADDED_NUMBER), F.trim(t).try_cast("double"))


@reusable
def price_decimal_comma(c, thousands: bool = False) -> Column:
    """Keep digits, '.' and ','; every ',' becomes '.'; read as a number or NULL.

    ``1.234,56 €`` becomes ``1.234.56`` and so NULL, to match the published clean
    table. With ``thousands`` the first number of the text counts: its last mark is
    decimal when one or two digits follow, and other marks group thousands.
    """
    if thousands:
        run = F.regexp_extract(as_col(c), r"([0-9][0-9.,]*)", 1)
        cents = F.regexp_extract(run, r"[.,]([0-9]{1,2})$", 1)
        whole = F.translate(F.regexp_replace(run, r"[.,][0-9]{1,2}$", ""), ".,", "")
        return F.concat(whole, F.lit("."), cents).try_cast("double")
    kept = F.regexp_replace(as_col(c), "[^0-9.,]", "")
    return plain_number(F.translate(kept, ",", "."))


@reusable
def price_from_parts(whole, fraction, thousands: bool = False) -> Column:
    """``whole + '.' + fraction`` (each defaulting to '0'), keeping only digits and dots.

    ``1.204`` and ``56`` give ``1.204.56``, or ``1204.56`` with ``thousands``, where
    marks inside a part are dropped.
    """
    kept = "[^0-9]" if thousands else "[^0-9.]"
    parts = [F.regexp_replace(F.coalesce(as_col(c), F.lit("0")), kept, "") for c in (whole, fraction)]
    return F.concat(parts[0], F.lit("."), parts[1])


@reusable
def digits_count(c, default: int = 0) -> Column:
    """All ASCII digits joined into a bigint (rooms, reviews); none gives ``default``."""
    d = F.regexp_replace(as_col(c), "[^0-9]", "")
    return F.coalesce(F.when(d != "", d.try_cast("bigint")), F.lit(default).cast("bigint"))


@reusable
def first_int(c, pattern: str, default: int = 0) -> Column:
    """Group 1 of the first match of ``pattern`` as a bigint, else ``default``."""
    g = F.regexp_extract(as_col(c), pattern, 1)
    return F.coalesce(F.when(g != "", g.try_cast("bigint")), F.lit(default).cast("bigint"))


@reusable
def first_decimal(c, pattern: str = r"(\d+[.,]\d+)") -> Column:
    """First number with a decimal separator, ',' read as '.', else NULL."""
    g = F.regexp_extract(as_col(c), pattern, 1)
    return F.when(g != "", F.translate(g, ",", ".").try_cast("double"))


@reusable
def rating_token(c) -> Column:
    """Rating text before the first space with ',' as '.', read as a double (NULL if not a number)."""
    r = _rating_text(c)
    tok = F.translate(F.substring_index(r, " ", 1), ",", ".")
    return F.when(tok.rlike(r"^[0-9]+(\.[0-9]*)?$|^\.[0-9]+$"), tok.try_cast("double"))


@reusable
def rating_number_text(c) -> Column:
    """First ``\\d+[.,]?\\d*`` in the rating text, kept as text; '' when none."""
    return F.regexp_extract(_rating_text(c), r"(\d+[.,]?\d*)", 1)


def _rating_text(c) -> Column:
    c = as_col(c)
    return F.when(c.isNull() | (F.trim(c) == ""), F.lit("0")).otherwise(c)


@reusable
def weight_kg(c, unit: str = "text") -> Column:
    """Pack weight in kilos from the product text.

    Takes the first number followed by ``kg``, ``g`` or ``gr`` (unit in any
    case) and divides it by 1000 when the whole text contains ``g`` but not
    ``kg``, both case-sensitive. ``12 Kg`` therefore gives 0.012 and
    ``400 g 9,50 €/kg`` gives 400, the published behaviour.

    ``unit="matched"`` goes by the unit that follows the number, which must end
    there, and counts the units of a multipack: ``6 x 85 g`` gives 0.51.
    """
    c = as_col(c)
    if unit == "matched":
        pattern = r"(?i)(?:([0-9]+)\s*x\s*)?([0-9]+(?:[.,][0-9]+)?)\s*(kg|gr|g)(?![\p{L}\p{N}])"
        packs, number, found = [F.regexp_extract(c, pattern, i) for i in (1, 2, 3)]
        kilos = F.translate(number, ",", ".").try_cast("double") / F.when(F.lower(found) == "kg", 1).otherwise(1000)
        return kilos * F.coalesce(packs.try_cast("double"), F.lit(1.0))
    if unit != "text":
        raise ValueError(f"unit must be 'text' or 'matched', not {unit!r}")
    g = F.regexp_extract(c, r"(\d+[.,]?\d*)\s*(?i)(kg|g|gr)", 1)
    n = F.when(g != "", F.translate(g, ",", ".").try_cast("double"))
    grams = c.contains("g") & ~c.contains("kg")
    return F.when(grams, n / 1000.0).otherwise(n)


@reusable
def convert_currency(price, currency, rates: dict[str, float] | None = None) -> Column:
    """Divide by the rate of the row's currency; other or NULL currencies pass through.

    The default converts Chilean pesos to euros at 980 CLP per EUR.
    """
    rates = {"CLP": 980.0} if rates is None else rates
    p, cur = as_col(price), as_col(currency)
    out = p
    for code, rate in rates.items():
        out = F.when(cur == code, p / F.lit(float(rate))).otherwise(out)
    return out


@reusable
def presence_flag(c) -> Column:
    """1 when the count is above zero, else 0."""
    return F.when(as_col(c) > 0, F.lit(1)).otherwise(F.lit(0)).cast("bigint")


@reusable
def format_money(c) -> Column:
    """``$`` plus the value rounded half up to whole units, with comma grouping."""
    return F.concat(F.lit("$"), F.format_number(F.round(as_col(c), 0), 0))


CAPTURE_FORMAT = "yyyy-MM-dd HH:mm:ss"


def captured_at(col: str = "fecha_captura") -> Column:
    """Capture time read as ``yyyy-MM-dd HH:mm:ss``; NULL when unreadable."""
    return F.try_to_timestamp(F.col(col), F.lit(CAPTURE_FORMAT)).cast("timestamp_ntz")
