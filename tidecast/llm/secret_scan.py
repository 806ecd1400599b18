"""Find secrets in texts by patterns and by the entropy of random-looking strings.

Everything is a column expression over one row, so a scan needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.llm.expressions import let

ASSIGNMENT = (
    r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"

#: Character classes of random strings: name, pattern of a candidate, bits per character
#: from which a window of WINDOW characters counts as random.
CLASSES = (
    ("hex digits", r"(?<![0-9A-Za-z])[0-9A-Fa-f]{20,}(?![0-9A-Za-z])", 3.0),
    ("base64", r"[A-Za-z0-9+/_-]{20,}", 3.7),
)
WINDOW = 20

#: Candidates that are no secrets: words without digits or numbers without letters, unique
#: ids with dashes, and strings that say that they are placeholders.
ALLOWED = (
    r"^[A-Za-z+/_-]*$|^[0-9+/_-]*$"
    r"|^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$"
    r"|(?i)example|placeholder|xxxx|0123456789"
)

#: Texts without any of these hold no span of any kind.
ANY = (
    r"AKIA[A-Z0-9]|[0-9A-Za-z+/_-]{20}|[0-9a-f]{24}"
    r"|(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]"
)
KINDS = ("assign", "access", "hex", "entropy")


def _matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches with code-point offsets: ``start``, ``end``, ``found``.

    The text between the matches and the matches themselves give the offsets.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("found"))
    kind = "array<struct<start:int,end:int,found:string>>"

    def start(state: Column, pair: Column) -> Column:
        return state["at"] + F.length(pair["gap"])

    return F.aggregate(
        F.filter(pairs, lambda p: p["found"].isNotNull()),
        F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("out")),
        lambda state, pair: F.struct(
            (start(state, pair) + F.length(pair["found"])).alias("at"),
            F.concat(
                state["out"],
                F.array(F.struct(
                    start(state, pair).alias("start"),
                    (start(state, pair) + F.length(pair["found"])).alias("end"),
                    pair["found"].alias("found"),
                )),
            ).alias("out"),
        ),
        lambda state: state["out"],
    )


def _spans(matches: Column, kind: str) -> Column:
    return F.transform(
        matches,
        lambda m: F.struct(
            m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), m["end"].alias("end"),
            F.lit(kind).alias("kind"),
        ),
    )


def window_entropy(text: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``window``
    neighbouring characters; that of the whole string if it is shorter.

    The sum of n * log2(n) over the counts n of the window's characters is kept.
    A step changes it only by the counts of the character that leaves and of the
    one that enters. The window itself is kept too, so a step costs the same
    however long the text is.
    """

    def weight(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(n)).otherwise(0.0)

    def count(part: Column, char: Column) -> Column:
        return F.length(part) - F.length(F.replace(part, char, F.lit("")))

    def step(state: Column, char: Column) -> Column:
        last, full = state["window"], F.length(state["window"]) >= window
        left = let(count(last, F.substring(last, 1, 1)), lambda n: weight(n - 1) - weight(n))
        rest = F.when(full, F.substring(last, 2, window - 1)).otherwise(last)
        entered = let(count(rest, char), lambda n: weight(n + 1) - weight(n))
        total = state["sum"] + F.when(full, left).otherwise(0.0) + entered
        return let(F.struct(F.concat(rest, char).alias("window"), total.alias("sum")), lambda now: F.struct(
            now["window"].alias("window"), now["sum"].alias("sum"),
            F.when(F.length(now["window"]) >= window, F.greatest(state["best"], entropy(now)))
            .otherwise(state["best"]).alias("best"),
        ))

    def entropy(state: Column) -> Column:
        size = F.length(state["window"]).cast("double")
        return F.log2(size) - state["sum"] / size

    return F.when(F.length(text) > 0, F.aggregate(
        F.array_remove(F.split(text, ""), ""),
        F.struct(F.lit("").alias("window"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("best")),
        step,
        lambda state: F.when(F.length(text) < window, entropy(state)).otherwise(state["best"]),
    )).otherwise(0.0)


def secret_spans(text: Column) -> Column:
    """All secrets of a text: an array of ``start``, ``rank``, ``end``, ``kind``,
    ordered by start and then kind.

    Offsets count code points; the end is exclusive. Kinds: ``assign`` (a value of
    6 or more characters given to a password, secret, token or key), ``access``
    (access key ids of 20 or more characters), ``hex`` (24 or more lowercase hex
    digits) and ``entropy`` (strings of one character class with a random-looking
    window that are not on the allow-list and not inside a span of another kind).
    """
    given = F.filter(
        _matches(text, ASSIGNMENT), lambda m: F.length(F.regexp_extract(m["found"], ASSIGNMENT, 2)) >= 6
    )
    base = F.concat(
        _spans(given, "assign"), _spans(_matches(text, ACCESS_KEY), "access"), _spans(_matches(text, HEX), "hex")
    )

    def looks_random(pattern: str, bits: float) -> Column:
        return F.filter(
            _matches(text, pattern),
            lambda m: ~m["found"].rlike(ALLOWED) & (window_entropy(m["found"]) >= bits),
        )

    random = F.array_distinct(F.concat(*[looks_random(pattern, bits) for _, pattern, bits in CLASSES]))

    def added(known: Column) -> Column:
        outside = F.filter(
            random, lambda m: ~F.exists(known, lambda b: (b["start"] <= m["start"]) & (b["end"] >= m["end"]))
        )
        return F.array_sort(F.concat(known, _spans(outside, "entropy")))

    return let(base, added)


def find_secrets(docs: DataFrame, text_column: str = "text", output: str = "secrets") -> DataFrame:
    """Add the secrets of every whole text as the column ``output`` (see :func:`secret_spans`).

    A null or empty text has an empty array. All rows and other columns stay; a
    column named ``output`` is replaced.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    empty = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    return docs.withColumn(output, F.when(text.rlike(ANY), let(text, secret_spans)).otherwise(empty))


def redact_secrets(docs: DataFrame, text_column: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """Replace every secret in the texts by ``mark``; overlapping ones together by one mark.

    Keeps all rows and columns. A text without secrets, and a null one, stays as it is.
    """
    text = F.col(text_column)

    def rebuilt(spans: Column) -> Column:
        return F.aggregate(
            spans,
            F.struct(F.lit("").alias("out"), F.lit(0).alias("at")),
            lambda s, m: F.struct(
                F.when(
                    m["start"] >= s["at"],
                    F.concat(s["out"], F.substring(text, s["at"] + 1, m["start"] - s["at"]), F.lit(mark)),
                ).otherwise(s["out"]).alias("out"),
                F.greatest(s["at"], m["end"]).alias("at"),
            ),
            lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))),
        )

    name = "__secrets"
    found = find_secrets(docs, text_column, name)
    return found.withColumn(
        text_column, F.when(F.size(name) > 0, let(F.col(name), rebuilt)).otherwise(text)
    ).select(*docs.columns)
