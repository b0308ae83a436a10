"""Replace personal data in texts by keyed surrogates of the same kind and format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adreach.llm.storage import read, stored

#: Forms of address, and the given names that may follow them in a surrogate.
TITLES = {"f": "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа", "m": "Mr|Herr|Monsieur|Señor|Sr|Господин"}
#: Other words that a name follows, of whatever gender.
CUES = "Dr|Prof|Professor|Doctor|[Mm]y name is|[Ii]ch heiße|[Jj]e m'appelle|[Mm]e llamo|[Мм]еня зовут"
GIVEN = {
    "f": ("Alma", "Carla", "Edith", "Flora", "Greta", "Helen", "Irene", "Julia", "Laura", "Marta", "Nora", "Vera"),
    "m": ("Adam", "Boris", "Daniel", "Emil", "Felix", "Hugo", "Ivan", "Jonas", "Leo", "Martin", "Oscar", "Victor"),
}
GIVEN_CYRILLIC = {
    "f": ("Алла", "Вера", "Дарья", "Елена", "Ирина", "Лидия", "Мария", "Нина", "Ольга", "Раиса", "Софья", "Юлия"),
    "m": ("Антон", "Борис", "Виктор", "Глеб", "Денис", "Егор", "Иван", "Кирилл", "Лев", "Максим", "Олег", "Павел"),
}
SYLLABLES = "ba be bo da de do ga ka ke ko la le lo ma me mo na ne no ra re ro sa se so ta te to va ve vo za".split()
SYLLABLES_CYRILLIC = "ба бе бо да де до га ка ке ко ла ле ло ма ме мо на не но ра ре ро са се со та те то ва ве во за".split()

_TITLE = "|".join(sorted("|".join([*TITLES.values(), CUES]).split("|"), key=len, reverse=True))
_NAME = r"\p{Lu}\p{Ll}{1,19}"
KINDS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "phone": r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){1,4}(?!\d)|\(\d{3}\) ?\d{3}-\d{4}(?!\d)|(?<!\d)\d{3}-\d{3}-\d{4}(?!\d)",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "ipv6": r"(?<![\w:])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\w:])",
    "ip": r"(?<![\d.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?![\d.]*\d)",
    "card": r"(?<!\w)\d(?:[ -]?\d){12,18}(?!\w)",
    "access_key": r"(?<!\w)AKIA[0-9A-Z]{16}(?!\w)",
    "secret": r"(?i:password|passwd|token|secret|api_key) {0,2}[=:] {0,2}\"?[^\s\"]{6,}",
    "given_name": rf"(?<!\p{{L}})(?:{_TITLE})\.? {_NAME}(?= {_NAME})",
    "surname": rf"\p{{Lu}}(?<=(?<!\p{{L}})(?:{_TITLE})\.? (?:{_NAME} )?\p{{Lu}})\p{{Ll}}{{1,19}}",
}
PATTERN = "|".join(f"(?:{p})" for p in KINDS.values())
#: What a surrogate keeps: country code, key prefix, name of the secret, form of address.
KEPT = rf'^(?:\+\d{{1,3}}(?=[ .(-])|AKIA|(?i:password|passwd|token|secret|api_key) {{0,2}}[=:] {{0,2}}"?|(?:{_TITLE})\.? )'


def _kind(value: Column) -> Column:
    out = F.lit("surname")
    for kind in reversed([k for k in KINDS if k != "surname"]):
        # Context outside the match is gone here, so the lookahead of a given name is dropped.
        own = rf"(?:{_TITLE})\.? {_NAME}" if kind == "given_name" else KINDS[kind]
        out = F.when(value.rlike(f"^(?:{own})$"), kind).otherwise(out)
    return out


def _byte(digest: Column, i: Column) -> Column:
    """The i-th byte (from 0) of a hexadecimal digest, which is used again from its start beyond its end."""
    return F.conv(F.substring(digest, (i * 2) % 128 + 1, F.lit(2)), 16, 10).cast("int")


def _digest(key: str, *parts: Column) -> Column:
    text = F.concat_ws("\x1f", F.lit(key), *[p.cast("string") for p in parts])
    return F.sha2(text, 512)


def _alike(value: Column, digest: Column, hexadecimal: Column) -> Column:
    """Replace each letter and digit by one of its class, in the same place and case."""

    def swap(i: Column) -> Column:
        c, n = F.substring(value, i + 1, F.lit(1)), _byte(digest, i)
        letter = F.when(hexadecimal, F.substring(F.lit("abcdef"), n % 6 + 1, F.lit(1))).otherwise(F.char(n % 26 + 97))
        return (
            F.when(c.rlike("[0-9]"), (n % 10).cast("string")).when(c.rlike("[a-z]"), letter).when(c.rlike("[A-Z]"), F.upper(letter)).otherwise(c)
        )

    places = F.when(F.length(value) > 0, F.sequence(F.lit(0), F.length(value) - 1)).otherwise(F.array().cast("array<int>"))
    return F.array_join(F.transform(places, swap), "")


def _pick(names: tuple | list, n: Column) -> Column:
    return F.get(F.array(*map(F.lit, names)), n % len(names))


def _check_sum(digits: Column) -> Column:
    """Luhn sum of a string of digits."""

    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int") * (1 + i % 2)
        return total + F.when(d > 9, d - 9).otherwise(d)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add)


def with_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Add ``surrogate`` to rows of kind, value, female and attempt, on which it depends, as well as on the key.

    It has the kind and format of the value. Card numbers stay valid or
    invalid by their check digit, addresses of one mail domain keep sharing
    one, and names keep their gender, where ``female`` or a form of address
    tells it, and their script. Names get longer with each attempt, so there
    are always enough of them.
    """
    # Each step is a column of its own, so that digests are computed once for a row and not for every character.
    kind, value, rest, digest, alike = map(F.col, ("kind", "value", "_rest", "_digest", "_alike"))
    domain = F.substring_index(value, "@", -1)
    steps = entities.withColumn("_kept", F.regexp_extract(value, KEPT, 0))
    steps = steps.withColumn("_rest", F.substring(value, F.length("_kept") + 1, F.length(value)))
    steps = steps.withColumns(
        {
            "_digest": _digest(key, kind, F.lower(rest), F.col("attempt")),
            "_shared": _digest(key, F.lit("domain"), F.lower(domain)),
            "_tail": F.concat(F.lit("."), F.substring_index(domain, ".", -1)),
            "_hex": ((kind == "secret") & rest.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$")) | (kind == "ipv6"),
        }
    )
    steps = steps.withColumn("_alike", _alike(F.when(kind == "email", F.substring_index(value, "@", 1)).otherwise(rest), digest, F.col("_hex")))
    owner = F.substring(domain, F.lit(1), F.length(domain) - F.length("_tail"))
    email = F.concat(alike, F.lit("@"), _alike(owner, F.col("_shared"), F.lit(False)), "_tail")

    steps = steps.withColumn("_first", F.concat(F.substring(rest, 1, 1), F.substring(alike, F.lit(2), F.length(alike) - 2)))
    sums = F.when(kind == "card", _check_sum(F.concat(F.regexp_replace("_first", r"\D", ""), F.lit("0"))))
    steps = steps.withColumn("_last", (10 - sums % 10) % 10)
    valid = _check_sum(F.regexp_replace(value, r"\D", "")) % 10 == 0
    last = F.when(valid, F.col("_last")).otherwise((F.col("_last") + 1 + _byte(digest, F.lit(40)) % 9) % 10)
    card = F.concat("_first", last.cast("string"))

    ip = F.concat_ws(".", *[(_byte(digest, F.lit(i)) % 254 + 1).cast("string") for i in range(4)])
    cyrillic, n = rest.rlike(r"\p{IsCyrillic}"), [_byte(digest, F.lit(i)) for i in range(5)]
    syllables = [F.when(cyrillic, _pick(SYLLABLES_CYRILLIC, x)).otherwise(_pick(SYLLABLES, x)) for x in n[1:]]
    more = F.transform(
        F.when(F.col("attempt") > 0, F.sequence(F.lit(5), F.col("attempt") + 4)).otherwise(F.array().cast("array<int>")),
        lambda i: F.when(cyrillic, _pick(SYLLABLES_CYRILLIC, _byte(digest, i))).otherwise(_pick(SYLLABLES, _byte(digest, i))),
    )
    surname = F.initcap(F.concat(*syllables, F.array_join(more, "")))
    told = F.when(F.col("_kept") != "", F.col("_kept").rlike(f"^(?:{TITLES['f']})"))
    female = F.coalesce("female", told, _byte(digest, F.lit(41)) % 2 == 0)
    names = {g: F.when(cyrillic, _pick(GIVEN_CYRILLIC[g], n[0])).otherwise(_pick(GIVEN[g], n[0])) for g in GIVEN}
    again = F.when(F.col("attempt") > 0, F.concat(F.lit("-"), surname)).otherwise("")
    given = F.concat("_kept", F.when(female, names["f"]).otherwise(names["m"]), again)
    return steps.select(
        "kind", "value", "female", "attempt",
        F.when(kind == "email", email).when(kind == "card", card).when(kind == "ip", ip).when(kind == "given_name", given)
        .when(kind == "surname", surname).otherwise(F.concat("_kept", alike)).alias("surrogate"),
    )


def distinct_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Give every row of ``entities(kind, value, female)`` a surrogate that no other entity has, as such or as its own value.

    Clashes are found with one grouping of all surrogates; the first entity
    keeps the surrogate and the others try again until no clash is left.
    """
    state = entities.distinct().withColumn("attempt", F.lit(0))
    same = Window.partitionBy("kind", "surrogate").orderBy("real", "attempt", "value")
    while True:
        state = stored(with_surrogates(state, key), "surrogate_candidates")
        taken = state.select("kind", "value", "female", "attempt", "surrogate", F.lit(1).alias("real")).union(
            state.select("kind", "value", "female", F.lit(0), F.col("value"), F.lit(0))
        )
        ranked = taken.withColumn("rank", F.row_number().over(same)).where("real = 1")
        state = stored(ranked.select("kind", "value", "female", "attempt", "surrogate", (F.col("rank") > 1).alias("clash")), "surrogates")
        if not state.where("clash").head(1):
            return state.select("kind", "value", "surrogate")
        state = state.withColumn("attempt", F.col("attempt") + F.col("clash").cast("int"))


def _named_again(gap: Column, names: Column) -> Column:
    """Cut a text into runs of letters and of other characters, and replace those that are one of ``names``.

    Returns structs of the new run and, for a name, its kind.
    """
    runs = F.split(gap, r"(?<=\p{L})(?!\p{L})|(?<!\p{L})(?=\p{L})", -1)

    def swap(run: Column) -> Column:
        # The position is 0 for other runs, and get() then finds nothing at -1.
        name = F.get(names, (F.array_position(names["old"], run) - 1).cast("int"))
        return F.struct(F.coalesce(name["new"], run).alias("text"), name["kind"].alias("kind"))

    return F.transform(runs, swap)


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace e-mail addresses, phone, card and IP numbers, access keys, secrets and names in ``text``.

    Names are found after a form of address or another cue, and then wherever
    else the same text has them as whole words. A given name has one surrogate
    under every form of address, of the gender that most of them tell.

    The same value gets the same surrogate wherever it occurs, and different
    values get different ones, so references stay traceable without telling
    whom they name. Whoever holds ``key`` can repeat the run. Adds the array
    ``entities`` with the kinds replaced, in the order of the text; texts
    without personal data, missing ones included, stay as they are.
    """
    docs = docs.drop("entities")
    hashed = F.xxhash64("text")
    matches = docs.select("doc_id", hashed.alias("text_hash"), F.posexplode(F.regexp_extract_all("text", F.lit(PATTERN), F.lit(0))).alias("at", "value"))
    found = matches.distinct().withColumn("kind", _kind(F.col("value")))
    address = F.when(F.col("kind") == "given_name", F.regexp_extract("value", KEPT, 0)).otherwise("")
    found = found.withColumn("address", address)
    found = found.withColumns({"whole": F.col("value"), "value": F.substring("value", F.length("address") + 1, F.length("value"))})
    found = stored(found, "personal_data")
    women, men = (F.count_if(F.col("address").rlike(rf"^(?:{TITLES[g]})(?!\p{{L}})")) for g in ("f", "m"))
    gender = F.when(women != men, women > men).alias("female")
    known = distinct_surrogates(found.groupBy("kind", "value").agg(gender), key)
    surrogate = F.concat("address", "surrogate").alias("surrogate")
    parts = found.join(known, ["kind", "value"]).groupBy("doc_id", "text_hash").agg(
        F.array_sort(F.collect_list(F.struct("at", surrogate, "kind", F.col("whole").alias("value")))).alias("parts")
    )
    bare = F.transform(
        F.filter("parts", lambda p: p["kind"].isin("given_name", "surname")),
        lambda p: F.struct(
            F.regexp_replace(p["value"], KEPT, "").alias("old"), F.regexp_replace(p["surrogate"], KEPT, "").alias("new"), p["kind"].alias("kind")
        ),
    )
    parts = parts.withColumn("names", bare)
    # Each gap between two finds is a list of runs; without names in the text, it is a single one.
    whole = F.struct(F.lit("").alias("text"), F.lit(None).cast("string").alias("kind"))
    gaps = F.transform(
        F.split("d.text", PATTERN, -1),
        lambda g: F.when(F.size("p.names") > 0, _named_again(g, F.col("p.names"))).otherwise(F.array(whole.withField("text", g))),
    )
    pieces = F.flatten(
        F.zip_with(gaps, "p.parts", lambda g, p: F.concat(g, F.array(F.struct(F.coalesce(p["surrogate"], F.lit("")).alias("text"), p["kind"].alias("kind")))))
    )
    joined = docs.withColumn("_hash", hashed).alias("d").join(parts.alias("p"), F.expr("d.doc_id <=> p.doc_id and d._hash = p.text_hash"), "left")
    joined = joined.select("d.*", F.when(F.col("p.parts").isNotNull(), pieces).alias("_pieces"))
    text = F.when(F.col("_pieces").isNull(), F.col("text")).otherwise(F.array_join("_pieces.text", "")).alias("text")
    kinds = F.filter("_pieces.kind", lambda k: k.isNotNull())
    columns = [text if c == "text" else F.col(f"`{c}`") for c in docs.columns]
    return joined.select(*columns, F.coalesce(kinds, F.array().cast("array<string>")).alias("entities"))


def surrogates_job(spark: SparkSession, source_dir: str, key: str = "documents") -> DataFrame:
    """Every document with its personal data replaced. Pass a secret ``key`` where the result leaves the house."""
    return replace_personal_data(read(spark, source_dir, "documents"), key)
