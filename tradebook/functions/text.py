"""Column expressions over file names and CSV lines.

Everything here is a native Spark expression, so it runs inside whole-stage code generation and
never leaves the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field preceded by its comma: a quoted field (doubled quotes allowed inside, any text
# glued after the closing quote kept with it) or a run of characters without a comma. The line
# gets a leading comma, so every match consumes at least one character. The quantifiers are
# possessive: a field with thousands of quotes takes no stack.
_CSV_FIELD = r',("[^"]*+(?:""[^"]*+)*+"[^,]*|[^,]*)'

_TRANSACTIONS_GLOB = "*_transactions*.csv"


def base_name(path: Column) -> Column:
    """The text after the last `/` of a path."""
    return F.substring_index(path, "/", -1)


def account_from_filename(name: Column) -> Column:
    """The third `_`-separated token from the end of a base name.

    With fewer than three tokens this is the first token, so `broker_transactions.csv` gives
    `broker`.
    """
    return F.substring_index(F.substring_index(name, "_", -3), "_", 1)


def period_from(name: Column) -> Column:
    """The export period's first day: the second token from the end, as a date."""
    token = F.substring_index(F.substring_index(name, "_", -2), "_", 1)
    return _iso_date(token)


def period_to(name: Column) -> Column:
    """The export period's last day: the last token without `.csv`, as a date."""
    token = F.regexp_replace(F.substring_index(name, "_", -1), r"\.csv$", "")
    return _iso_date(token)


def _iso_date(token: Column) -> Column:
    return F.when(token.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), token.try_cast("date"))


def glob_to_regex(glob: str) -> str:
    """Translate a shell file-name glob (`*`, `?`, `[...]`) into an anchored Java regex."""
    out, i = [], 0
    while i < len(glob):
        c = glob[i]
        if c == "*":
            out.append(".*")
        elif c == "?":
            out.append(".")
        elif c == "[":
            j = glob.find("]", i + 1)
            if j < 0:
                out.append(re.escape(c))
            else:
                body = glob[i + 1:j]
                if body.startswith("!"):
                    body = "^" + body[1:]
                out.append("[" + body.replace("\\", "\\\\") + "]")
                i = j
        else:
            out.append(re.escape(c))
        i += 1
    return "^" + "".join(out) + "$"


def matches_glob(name: Column, glob: str = _TRANSACTIONS_GLOB) -> Column:
    """True when a base name matches a case-sensitive file-name glob."""
    return name.rlike(glob_to_regex(glob))


def csv_raw_fields(line: Column) -> Column:
    """Split a CSV line into its raw fields, quotes still on.

    Lines without a double quote take a plain split; the others go through the field regex. An
    empty line is one empty field.
    """
    return (F.when(F.instr(line, '"') == 0, F.split(line, ",", -1))
            .otherwise(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD), 1)))


def csv_field_value(raw: Column) -> Column:
    """The value of one raw CSV field.

    Enclosing quotes are removed and a doubled quote inside them becomes one quote. A field that
    is exactly `\\N`, or an unquoted `NULL`, is NULL; an empty field stays the empty string.
    """
    quoted = raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2)
    inner = F.replace(F.regexp_extract(raw, r'(?s)^"(.*)"$', 1), F.lit('""'), F.lit('"'))
    value = F.when(quoted, inner).otherwise(raw)
    is_null = (~quoted & (raw == "NULL")) | (value == "\\N")
    return F.when(is_null, F.lit(None).cast("string")).otherwise(value)


def csv_values(line: Column) -> Column:
    """The values of all fields of a CSV line.

    Without a quote or a NULL marker in the line, its pieces are the values.
    """
    special = line.contains('"') | line.contains("\\N") | line.contains("NULL")
    return (F.when(special, F.transform(csv_raw_fields(line), csv_field_value))
            .otherwise(F.split(line, ",", -1)))
