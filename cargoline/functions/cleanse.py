"""Text, number and date cleaning of raw feed columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The corrupted sequence that replaces accented letters in order geography text.
MOJIBAKE = "ï؟½"

# Corrupted order-country names and their repairs (43 pairs), matched exactly
# after trimming. Names not listed keep their trimmed value, corrupted or not.
ORDER_COUNTRY_REPAIRS: dict[str, str] = {
    "Panamï؟½": "Panama",
    "Mï؟½xico": "Mexico",
    "Repï؟½blica Dominicana": "Republica Dominicana",
    "Perï؟½": "Peru",
    "Haitï؟½": "Haiti",
    "Espaï؟½a": "Espana",
    "Bï؟½lgica": "Belgica",
    "Paï؟½ses Bajos": "Paises Bajos",
    "Japï؟½n": "Japon",
    "Pakistï؟½n": "Pakistan",
    "Bangladï؟½s": "Banglades",
    "Papï؟½a Nueva Guinea": "Papua Nueva Guinea",
    "Afganistï؟½n": "Afganistan",
    "Taiwï؟½n": "Taiwan",
    "Irï؟½n": "Iran",
    "Turquï؟½a": "Turquia",
    "Sudï؟½n": "Sudan",
    "Arabia Saudï؟½": "Arabia Saudi",
    "Repï؟½blica Democrï؟½tica del Congo": "Republica Democratica del Congo",
    "Azerbaiyï؟½n": "Azerbaiyan",
    "Repï؟½blica Checa": "Republica Checa",
    "Camerï؟½n": "Camerun",
    "Uzbekistï؟½n": "Uzbekistan",
    "Kazajistï؟½n": "Kazajistan",
    "Turkmenistï؟½n": "Turkmenistan",
    "Benï؟½n": "Benin",
    "Hungrï؟½a": "Hungria",
    "Tï؟½nez": "Tunez",
    "Emiratos ï؟½rabes Unidos": "Emiratos Arabes Unidos",
    "Kirguistï؟½n": "Kirguistan",
    "Nï؟½ger": "Niger",
    "Repï؟½blica Centroafricana": "Republica Centroafricana",
    "Gabï؟½n": "Gabon",
    "Repï؟½blica del Congo": "Republica del Congo",
    "Repï؟½blica de Gambia": "Republica de Gambia",
    "Etiopï؟½a": "Etiopía",
    "Barï؟½in": "Barein",
    "Lï؟½bano": "Libano",
    "Tayikistï؟½n": "Tayikistan",
    "Omï؟½n": "Oman",
    "Sudï؟½n del Sur": "Sudan del Sur",
    "Butï؟½n": "Butan",
    "Sï؟½hara Occidental": "Sahara Occidental",
}

NO_DESCRIPTION = "No description available"

ORDER_TS_FORMAT = "M/d/yyyy H:mm"
MOVEMENT_DATE_FORMAT = "M/d/yyyy"
LENIENT_FORMATS = ("M/d/yyyy H:mm:ss", "M/d/yyyy H:mm", "M/d/yyyy")

# Each rule is written once as Spark SQL text over a column name; the public
# functions wrap the text in one ``Column``. Building wide projections from
# text keeps plan construction to a single call per column (or one call for
# a whole ``selectExpr``), which matters when the driver talks to the JVM
# over a gateway.


def ident(name: str) -> str:
    """A column name as a quoted SQL identifier (dots select struct fields)."""
    return ".".join(f"`{part}`" for part in name.split("."))


def literal(text: str) -> str:
    """A Python string as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def trim_sql(name: str) -> str:
    return f"trim({ident(name)})"


def standardize_country_sql(name: str) -> str:
    t = trim_sql(name)
    return f"case when upper({t}) = 'EE. UU.' then 'United States' else {t} end"


def null_if_digits_sql(name: str, null_empty: bool = False) -> str:
    c = ident(name)
    bad = f"{c} rlike {literal(r'\A[0-9]+\z')}"
    if null_empty:
        bad = f"({bad} or {c} = '')"
    return f"case when {bad} then null else trim({c}) end"


def repair_mojibake_sql(name: str) -> str:
    return f"replace(replace({trim_sql(name)}, {literal(MOJIBAKE)}, 'ã'), '?', '@')"


def repair_country_sql(name: str, repairs: dict[str, str] | None = None) -> str:
    pairs = ORDER_COUNTRY_REPAIRS if repairs is None else repairs
    lookup = "map(" + ", ".join(f"{literal(k)}, {literal(v)}" for k, v in pairs.items()) + ")"
    t = trim_sql(name)
    return f"coalesce(try_element_at({lookup}, {t}), {t})"


def default_text_sql(name: str, default: str = NO_DESCRIPTION) -> str:
    return f"coalesce({trim_sql(name)}, {literal(default)})"


def decimal_or_zero_sql(name: str, scale: int = 2) -> str:
    dt = f"decimal(18,{scale})"
    return f"coalesce(cast({ident(name)} as {dt}), cast(0 as {dt}))"


def parse_date_strict_sql(name: str, fmt: str, what: str) -> str:
    c = ident(name)
    failure = f"case when {c} is not null then raise_error(concat({literal('unparseable ' + what + ': ')}, {c})) end"
    return f"coalesce(cast(try_to_timestamp({c}, {literal(fmt)}) as date), cast({failure} as date))"


def parse_date_lenient_sql(name: str) -> str:
    c = ident(name)
    parts = ", ".join(f"try_to_timestamp({c}, {literal(f)})" for f in LENIENT_FORMATS)
    return f"cast(coalesce({parts}) as date)"


def trim_spaces(name: str) -> Column:
    """Remove leading and trailing U+0020 spaces; tabs and other blanks stay."""
    return F.expr(trim_sql(name))


def standardize_country(name: str) -> Column:
    """Spell every variant of ``EE. UU.`` as ``United States``; trim the rest."""
    return F.expr(standardize_country_sql(name))


def null_if_digits(name: str, null_empty: bool = False) -> Column:
    """Null a value made only of ASCII digits, else trim it.

    The test runs on the untrimmed value, so ``' 123 '`` survives as ``'123'``.
    With ``null_empty`` the empty string is nulled as well.
    """
    return F.expr(null_if_digits_sql(name, null_empty))


def repair_mojibake(name: str) -> Column:
    """Trim, turn the corrupted sequence into ``ã`` and then ``?`` into ``@``."""
    return F.expr(repair_mojibake_sql(name))


def repair_country(name: str, repairs: dict[str, str] | None = None) -> Column:
    """Map a trimmed corrupted country name to its repair; others pass through."""
    return F.expr(repair_country_sql(name, repairs))


def default_text(name: str, default: str = NO_DESCRIPTION) -> Column:
    """Trim, and replace null with a default; a blank value stays empty."""
    return F.expr(default_text_sql(name, default))


def decimal_or_zero(name: str, scale: int = 2) -> Column:
    """Cast to ``decimal(18, scale)``, rounding half-up; null becomes zero.

    Doubles convert through their shortest decimal text; overflow raises.
    """
    return F.expr(decimal_or_zero_sql(name, scale))


def parse_date_strict(name: str, fmt: str, what: str) -> Column:
    """Parse text to a date with one pattern; unparseable text fails the job."""
    return F.expr(parse_date_strict_sql(name, fmt, what))


def parse_date_lenient(name: str) -> Column:
    """Parse ``M/d/yyyy`` with an optional ``H:mm`` or ``H:mm:ss``; bad text gives null."""
    return F.expr(parse_date_lenient_sql(name))
