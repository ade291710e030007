"""Replace personal data in texts by keyed pseudonyms of the same format.

Numbers and dates go through a Feistel permutation of their own domain: a
card number becomes another valid card number, a date another date.  Equal
values get equal pseudonyms, so records stay linked, and only who has the key
can tell which value stood there.  All of it is SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 10

ACCESS_KEY = r"(?<![\p{L}\p{N}])A[KS]IA[0-9A-Z]{16}(?![\p{L}\p{N}])"
# Groups that repeat without a limit are possessive: the others recurse, and a long text would exhaust the stack.
SECRET = r"(?<![\p{L}\p{N}])[0-9a-fA-F]{32,}+(?![\p{L}\p{N}])"
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}+@[\p{L}\p{N}-]{1,63}+(?:\.[\p{L}\p{N}-]{1,63}+)++"
ADDRESS = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)"
DATE = r"(?<![\d-])\d{4}-\d{2}-\d{2}(?![\d-])"
PHONE = r"(?<![\d+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]\d{3,4}[ .-]?\d{3,4}(?![\d-])|(?<![\d+])\+\d{8,15}(?!\d)"
CARD = r"(?<!\d)(?:\d{13,19}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{4} \d{6} \d{5}|\d{4}-\d{6}-\d{5})(?!\d)"
#: A name and what is assigned to it; only the value is replaced.
PASSWORD = r"(?i:password|passwd|pwd|secret|api_?key|token)[=:][^\s\"',;]{6,}+"
ANY = "|".join([SECRET, ACCESS_KEY, PASSWORD, EMAIL, ADDRESS, DATE, CARD, PHONE])

#: Dates from 1900-01-01 on that are permuted among each other: 250 * 292 days.
FIRST_DAY, DAY_PARTS = "1900-01-01", (250, 292)


def _sql(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def permuted(left: str, right: str, left_size: str, right_size: str, key: str, kind: str) -> str:
    """SQL for a keyed permutation of pairs (left, right) below the two sizes; ``key`` is SQL, too.

    An unbalanced Feistel network: in turn, each part is shifted, modulo its
    size, by a keyed digest of the other.  Gives a struct of ``l`` and ``r``.
    """
    def shift(other: str) -> str:
        return (f"cast(conv(substr(sha2(concat_ws(':', {key}, {_sql(kind)}, {left_size}, {right_size}, i, "
                f"{other}), 256), 1, 14), 16, 10) as bigint)")
    start = f"struct(cast({left} as bigint) as l, cast({right} as bigint) as r)"
    return (f"aggregate(sequence(1, {ROUNDS}), {start}, (s, i) -> if(i % 2 = 1, "
            f"struct(cast((s.l + {shift('s.r')}) % {left_size} as bigint) as l, s.r as r), "
            f"struct(s.l as l, cast((s.r + {shift('s.l')}) % {right_size} as bigint) as r)))")


def _let(name: str, value: str, body: str) -> str:
    """SQL that computes a value once and uses it in ``body`` under a name."""
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


def _digits(text: str, key: str, kind: str) -> str:
    """SQL for other digits of the same number, for texts of 2 to 36 digits."""
    half = f"cast(length({text}) / 2 as int)"
    rest = f"(length({text}) - {half})"
    pair = permuted(f"left({text}, {half})", f"right({text}, {rest})",
                    f"cast(pow(10, {half}) as bigint)", f"cast(pow(10, {rest}) as bigint)", key, kind)
    return _let("p", pair, f"concat(lpad(p.l, {half}, '0'), lpad(p.r, {rest}, '0'))")


def _luhn(text: str, last: int) -> str:
    """SQL for the Luhn sum; digits are doubled from the ``last``-th of the end on."""
    digit = f"cast(substr(reverse({text}), k, 1) as int)"
    return (f"aggregate(sequence(1, length({text})), 0, (a, k) -> a + if(k % 2 = {last % 2}, "
            f"{digit} * 2 - if({digit} > 4, 9, 0), {digit}))")


def _refill(text: str, digits: str) -> str:
    """SQL that puts new digits in the places of the old ones."""
    return (f"array_join(zip_with(split({text}, '[0-9]', -1), split({digits}, ''), "
            f"(a, b) -> concat(coalesce(a, ''), coalesce(b, ''))), '')")


def pseudonym(key: str) -> str:
    """SQL for the pseudonym of one found value ``m``; a value that fails its test stays."""
    number = "regexp_replace(m, '[^0-9]', '')"
    octets = [f"cast(split(m, '[.]')[{i}] as int)" for i in range(4)]
    address = permuted(f"{octets[0]} * 256 + {octets[1]}", f"{octets[2]} * 256 + {octets[3]}",
                       "65536", "65536", key, "address")
    day = f"datediff(try_cast(m as date), date'{FIRST_DAY}')"
    a, b = DAY_PARTS
    date = permuted(f"floor({day} / {b})", f"{day} % {b}", str(a), str(b), key, "date")
    body = "left(d, length(d) - 1)"
    card = _let("d", number, _let("n", _digits(body, key, "card"),
                                  _refill("m", f"concat(n, (10 - {_luhn('n', 1)} % 10) % 10)")))
    prefix = "greatest(length(d) - 10, 0)"
    phone = _let("d", number, _let("t", f"substr(d, {prefix} + 1)",
                                   _refill("m", f"concat(left(d, {prefix}), {_digits('t', key, 'phone')})")))
    digest = f"sha2(concat_ws(':', {key}, 'text', lower(m)), 512)"

    def hex_digits(length: str) -> str:
        # A digest has 128 digits; longer values get digests of the first one and a number.
        more = f"transform(sequence(1, cast(({length} - 1) div 128 as int)), i -> sha2(concat_ws(':', {key}, h, i), 512))"
        return _let("h", digest, f"if({length} <= 128, left(h, {length}), left(concat(h, array_join({more}, '')), {length}))")
    name = "regexp_extract(m, '^[A-Za-z_]+[=:]', 0)"
    return f"""case
      when m rlike {_sql('^' + PASSWORD + '$')} then concat({name}, {hex_digits(f'(length(m) - length({name}))')})
      when contains(m, '@') then concat('user', left({digest}, 16), '@example.invalid')
      when m rlike {_sql('^' + ACCESS_KEY + '$')} then concat(left(m, 4), upper(left({digest}, 16)))
      when m rlike {_sql('^' + SECRET + '$')} then {hex_digits('length(m)')}
      when m rlike {_sql('^' + ADDRESS + '$')} then if({' and '.join(f'{x} < 256' for x in octets)},
        {_let('p', address, "concat_ws('.', p.l div 256, p.l % 256, p.r div 256, p.r % 256)")}, m)
      when m rlike {_sql('^' + DATE + '$')} then if({day} between 0 and {a * b - 1},
        {_let('p', date, f"cast(date_add(date'{FIRST_DAY}', cast(p.l * {b} + p.r as int)) as string)")}, m)
      when m rlike {_sql('^(?:' + CARD + ')$')} and {_luhn(number, 0)} % 10 = 0 then {card}
      when m rlike {_sql('^(?:' + PHONE + ')$')} then {phone}
      else m end"""


def replaced(text: str, key: str) -> Column:
    """The column ``text`` with pseudonyms for the personal data in it; ``key`` is SQL, such as a column's name."""
    # The text between the finds and the finds' pseudonyms, in turn.
    return F.expr(f"""case when `{text}` rlike {_sql(ANY)} then array_join(zip_with(
        split(`{text}`, {_sql(ANY)}, -1),
        transform(regexp_extract_all(`{text}`, {_sql(ANY)}, 0), m -> {pseudonym(key)}),
        (a, b) -> concat(coalesce(a, ''), coalesce(b, ''))), '') else `{text}` end""")


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal data in ``text``; all other columns and rows stay.

    - card numbers (Luhn-valid, 13 to 19 digits): another valid number;
    - phone numbers: other digits after the country code, same punctuation;
    - IPv4 addresses: another address;
    - ISO dates from 1900 on: another date of the same two centuries;
    - keys and tokens of 32 or more hex digits, and what is assigned to a name
      such as ``password=``: as many hex digits, however long; so are cloud access key ids;
    - e-mail addresses: ``user<digest>@example.invalid``.

    What looks like one of these but isn't valid, such as a number with a
    wrong check digit or an octet of 300, stays.  A null text stays null.
    A column ``n_chars``, if there is one, gets the new text's length.
    """
    name = "pseudonym_key"
    while name in docs.columns:
        name += "_"
    # As the result of a query, the key is no text in plans and event logs.
    secret = docs.sparkSession.createDataFrame([(key,)], "secret string").scalar()
    out = docs.withColumn(name, secret).withColumn("text", replaced("text", f"`{name}`")).drop(name)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out
