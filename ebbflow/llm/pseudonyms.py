"""Format-preserving pseudonyms for personal data, in SQL expressions alone.

Card numbers, IPv4 addresses, phone numbers, dates and the local parts of e-mail
addresses are found and checked, then replaced through a keyed Feistel network
over the values of their own format. It is a permutation: equal values get equal
pseudonyms in every document, different ones stay different, and each result is
again a valid value of that format (cards keep a right check digit).
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbflow.sources.tables import read_input

KEY_SETTING = "spark.ebbflow.pseudonymKey"
ROUNDS = 10
_START, _END = r"(?<![A-Za-z0-9_.+@-])", r"(?![A-Za-z0-9_@]|[.-][A-Za-z0-9])"
#: Kinds in the order in which they are tried.
PATTERNS = {
    # Longer than mail systems allow is no address; without these bounds a long text could exhaust the stack.
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}+\.){1,20}[A-Za-z]{2,63}",
    "ip": _START + r"(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])" + _END,
    "date": _START + r"[12][0-9]{3}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])" + _END,
    "card": _START + r"(?:[2-6][0-9]{3}(?:[ -]?[0-9]{4}){3}|3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5})" + _END,
    "phone": r"(?<![A-Za-z0-9_.@+-])(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}" + _END,
    "world_phone": r"(?<![A-Za-z0-9_.@+-])\+[2-9][0-9](?:[ .-]?\(?[0-9]{1,5}\)?){2,6}" + _END,
}
ANY = "|".join(PATTERNS.values())
#: Dates move within one 400-year cycle of the calendar, 146,097 days = 189 * 773.
FIRST_DAY, YEARS = "1800-01-01", (1800, 2199)


def _mask(kind: str, value: str, left: str, right: str) -> str:
    """SQL: the permuted number; `left` * `right` is how many numbers the format has."""
    digest = f"cast(conv(substr(sha2(concat_ws(':', pseudonym_key, '{kind}', i, if(i % 2 = 1, s.r, s.l)), 256), 1, 15), 16, 10) as bigint)"
    return (
        f"aggregate(sequence(1, {ROUNDS}), named_struct('l', cast({value} as bigint) div {right}, 'r', cast({value} as bigint) % {right}), "
        f"(s, i) -> named_struct('l', if(i % 2 = 1, (s.l + {digest}) % {left}, s.l), 'r', if(i % 2 = 1, s.r, (s.r + {digest}) % {right})), "
        f"s -> s.l * {right} + s.r)"
    )


def _with(name: str, value: str, body: str) -> str:
    """SQL: `body` in which `name` stands for a value worked out once."""
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


def _refill(old: str, digits: str) -> str:
    """SQL: `old` with its digits replaced in order, all signs between them kept."""
    before = f"length(regexp_replace(substr({old}, 1, p), '[^0-9]', ''))"
    return f"array_join(transform(sequence(1, length({old})), p -> if(substr({old}, p, 1) rlike '[0-9]', substr({digits}, {before}, 1), substr({old}, p, 1))), '')"


def _luhn(digits: str) -> str:
    """SQL: the check digit for the digits before it."""
    doubled = f"cast(substr({digits}, length({digits}) - j, 1) as int) * if(j % 2 = 0, 2, 1)"
    return f"cast((10 - aggregate(sequence(0, length({digits}) - 1), 0, (t, j) -> t + {doubled} - if({doubled} > 9, 9, 0)) % 10) % 10 as string)"


def _letters(value: str) -> str:
    """SQL: a string whose letters and digits are shifted within their kind, each half by a keyed digest of the other."""
    digest = "sha2(concat_ws(':', pseudonym_key, 'email', i, if(i % 2 = 1, s.r, s.l)), 512)"
    half = "if(i % 2 = 1, s.l, s.r)"
    shift = "cast(conv(substr(h, 1 + 4 * ((p - 1) % 32), 4), 16, 10) as int)"
    code = f"ascii(substr({half}, p, 1))"
    char = " ".join(
        f"when {code} between {low} and {low + size - 1} then char({low} + ({code} - {low} + {shift}) % {size})" for low, size in ((48, 10), (65, 26), (97, 26))
    )
    moved = _with("h", digest, f"array_join(transform(filter(sequence(0, length({half})), p -> p > 0), p -> case {char} else substr({half}, p, 1) end), '')")
    return (
        f"aggregate(sequence(1, {ROUNDS}), named_struct('l', substr({value}, 1, length({value}) div 2), 'r', substr({value}, length({value}) div 2 + 1)), "
        f"(s, i) -> {_with('m', moved, 'named_struct(' + repr('l') + ', if(i % 2 = 1, m, s.l), ' + repr('r') + ', if(i % 2 = 1, s.r, m))')}, s -> concat(s.l, s.r))"
    )


def _pseudonym(v: str) -> str:
    """SQL: the pseudonym of one found string; it stays as it is if it proves to be no valid value."""
    digits = f"regexp_replace({v}, '[^0-9]', '')"
    payload = "substr(d, 1, 15)"
    card = _with("q", f"lpad(cast({_mask('card', payload, '100000000', '10000000')} as string), 15, '0')", f"concat(q, {_luhn('q')})")
    # A card of 15 digits is known by its first two, which stay.
    short = _with("q", f"concat(substr(d, 1, 2), lpad(cast({_mask('card15', 'substr(d, 3, 12)', '1000000', '1000000')} as string), 12, '0'))", f"concat(q, {_luhn('q')})")
    octets = f"aggregate(split({v}, '[.]'), cast(0 as bigint), (t, o) -> t * 256 + cast(o as int))"
    address = _with("n", _mask("ip", octets, "65536", "65536"), "concat_ws('.', n div 16777216, n div 65536 % 256, n div 256 % 256, n % 256)")
    day = f"datediff(try_to_date({v}), date'{FIRST_DAY}')"
    date = f"cast(date_add(date'{FIRST_DAY}', cast({_mask('date', day, '189', '773')} as int)) as string)"
    # Area and exchange codes from 200 to 999 can be dialled and stay so; lower ones stay below 200.
    area, exchange = "cast(substr(d, -10, 3) as bigint)", "cast(substr(d, -7, 3) as bigint)"
    (area_from, areas), (exchange_from, exchanges) = ((f"if({code} < 200, 0, 200)", f"if({code} < 200, 200, 800)") for code in (area, exchange))
    local = f"((({area} - {area_from}) * {exchanges} + {exchange} - {exchange_from}) * 10000 + cast(substr(d, -4) as bigint))"
    codes = f"lpad(cast({area_from} + n div (10000 * {exchanges}) as string), 3, '0'), lpad(cast({exchange_from} + n div 10000 % {exchanges} as string), 3, '0')"
    phone = _with("n", _mask("phone", local, f"(100 * {areas})", f"(100 * {exchanges})"), f"concat(substr(d, 1, length(d) - 10), {codes}, lpad(cast(n % 10000 as string), 4, '0'))")
    # After the country code, as many digits as there were.
    half = "cast(pow(10, (length(d) - 2) div 2) as bigint)"
    rest = "cast(pow(10, length(d) - 2 - (length(d) - 2) div 2) as bigint)"
    world = f"concat(substr(d, 1, 2), lpad(cast({_mask('world', 'substr(d, 3)', half, rest)} as string), length(d) - 2, '0'))"
    cards = (
        f"case when length(d) = 16 and substr(d, 16) = {_luhn(payload)} then {_with('f', card, _refill(v, 'f'))} "
        f"when length(d) = 15 and substr(d, 15) = {_luhn('substr(d, 1, 14)')} then {_with('f', short, _refill(v, 'f'))} else {v} end"
    )
    pattern = {kind: text.replace("\\", "\\\\") for kind, text in PATTERNS.items()}
    return (
        f"case when {v} like '%@%' then concat({_letters(f'substring_index({v}, {chr(39)}@{chr(39)}, 1)')}, '@', substring_index({v}, '@', -1)) "
        f"when {v} rlike '^{pattern['ip']}$' then {address} "
        f"when {v} rlike '^{pattern['date']}$' then if(try_to_date({v}) is not null and year(try_to_date({v})) between {YEARS[0]} and {YEARS[1]}, {date}, {v}) "
        f"when {v} rlike '^{pattern['card']}$' then {_with('d', digits, cards)} "
        f"when {v} rlike '^{pattern['phone']}$' then {_with('d', digits, _with('f', phone, _refill(v, 'f')))} "
        f"else {_with('d', digits, f'if(length(d) between 8 and 15, {_with(chr(102), world, _refill(v, chr(102)))}, {v})')} end"
    )


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """`docs` with personal data in `text` replaced; all other columns and the order of columns are kept.

    Texts without personal data, null and empty ones stay as they are, as do dates
    outside 1800 to 2199 and card numbers with a wrong check digit. Repeated rows get
    equal texts. The key is looked up as the query runs, so no plan or log shows it.
    """
    pattern = ANY.replace("\\", "\\\\")
    name = f"{max(docs.columns, key=len)}_key"  # longer than the names there are
    pseudonym = _pseudonym("v").replace("pseudonym_key", f"`{name}`")
    found = f"transform(regexp_extract_all(text, '{pattern}', 0), v -> {pseudonym})"
    rebuilt = f"array_join(transform(split(text, '{pattern}', -1), (gap, at) -> concat(gap, coalesce(get(found, at), ''))), '')"
    text = F.expr(f"if(text rlike '[0-9@]', {_with('found', found, rebuilt)}, text)")
    known = docs.sparkSession.createDataFrame([(key,)], "key string")
    return docs.withColumn(name, known.scalar()).withColumn("text", text).drop(name)


def session_key(spark: SparkSession) -> str:
    """The key set for the session, or else a new random one: pseudonyms then link within one run alone."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their personal data replaced by linked pseudonyms."""
    return pseudonymise(read_input(spark, folder, "documents"), session_key(spark))
