"""Quality rules whose cutoffs keep good documents with a stated confidence.

A fixed base rule rejects texts that are too short or repeat themselves. Beyond
it, each measure of a text gets a cutoff per language; languages with too few labelled
documents to prove anything are taken together. Labelled documents decide: a cutoff may
be used only if an exact binomial test shows, for all languages and measures together,
that it rejects no more than a stated share of good documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast.llm.expressions import let, words_of
from tidecast.llm.storage import Workspace

#: Shares between 0 and 1 that can have a cutoff; high values speak against a text.
MEASURES = ("symbol_share", "capital_share", "duplicate_line_share", "repeated_word_share")
#: Cutoffs tried for each measure: 0.01, 0.02, ... 1.
STEPS = 100
#: Languages with cutoffs up to which their table goes to every task.
BROADCAST_ROWS = 10_000


def _repeated_windows(words: Column) -> Column:
    """Words inside 3-word windows that the text holds twice or more."""
    n = F.size(words) - 2
    triples = F.transform(
        F.arrays_zip(
            F.slice(words, 1, n).alias("a"), F.slice(words, 2, n).alias("b"), F.slice(words, 3, n).alias("c")
        ),
        lambda w: F.xxhash64(w["a"], w["b"], w["c"]),
    )

    def covered(places: Column) -> Column:
        """Words that windows at these ascending places cover; they overlap if close."""
        steps = F.zip_with(
            F.slice(places, 1, F.size(places) - 1), F.slice(places, 2, F.size(places) - 1),
            lambda a, b: F.least(b - a, F.lit(3)),
        )
        return F.aggregate(steps, F.lit(3), lambda total, step: total + step)

    def places(hashes: Column) -> Column:
        """Places of windows that equal a neighbour once sorted."""
        ordered = F.sort_array(
            F.arrays_zip(hashes.alias("h"), F.sequence(F.lit(0), F.size(hashes) - 1).alias("at"))
        )

        def equal(rows: Column) -> Column:
            none = F.array(F.lit(None).cast("bigint"))
            values = F.transform(rows, lambda r: r["h"])
            zipped = let(values, lambda v: F.arrays_zip(
                v.alias("own"),
                F.concat(none, F.slice(v, 1, F.size(v) - 1)).alias("before"),
                F.concat(F.slice(v, 2, F.size(v) - 1), none).alias("after"),
                F.transform(rows, lambda r: r["at"]).alias("at"),
            ))
            same = F.filter(
                zipped,
                lambda z: F.coalesce(z["own"] == z["before"], F.lit(False))
                | F.coalesce(z["own"] == z["after"], F.lit(False)),
            )
            return F.sort_array(F.transform(same, lambda z: z["at"]))

        return let(ordered, equal)

    count = let(triples, lambda t: F.when(
        F.size(F.array_distinct(t)) == F.size(t), F.lit(0)
    ).otherwise(let(places(t), covered)))
    return F.when(n > 1, count).otherwise(F.lit(0)).cast("long")


def text_measures(text: Column) -> Column:
    """Counts and shares of a whole text as one struct; a null text counts as empty.

    ``n_words``; ``word_chars`` (code points in words); ``n_symbols`` (characters of
    ``#*$%&|<>``); ``n_dup_lines`` (lines with a word that equal an earlier line);
    ``n_repeat_words`` (words in 3-word windows found twice or more); and the shares
    named in ``MEASURES``, zero for a text without words.
    """

    def measured(words: Column, lines: Column) -> Column:
        def shares(n_words: Column, chars: Column, symbols: Column, repeated: Column) -> Column:
            duplicates = F.size(lines) - F.size(F.array_distinct(lines))
            capitals = F.length(whole) - F.length(F.regexp_replace(whole, "[A-Z]+", ""))

            def part(some: Column, whole_count: Column) -> Column:
                return F.coalesce(F.try_divide(some, whole_count), F.lit(0.0)).cast("double")

            return F.struct(
                n_words.cast("long").alias("n_words"),
                chars.cast("long").alias("word_chars"),
                symbols.cast("long").alias("n_symbols"),
                duplicates.cast("long").alias("n_dup_lines"),
                repeated.cast("long").alias("n_repeat_words"),
                part(symbols, chars).alias("symbol_share"),
                part(capitals, chars).alias("capital_share"),
                part(duplicates, F.size(lines)).alias("duplicate_line_share"),
                part(repeated, n_words).alias("repeated_word_share"),
            )

        chars = F.length(F.array_join(words, ""))
        symbols = F.length(whole) - F.length(F.regexp_replace(whole, r"[#*$%&|<>]+", ""))
        counts = F.struct(
            F.size(words).alias("n"), chars.alias("chars"), symbols.alias("symbols"),
            _repeated_windows(words).alias("repeated"),
        )
        return let(counts, lambda c: shares(c["n"], c["chars"], c["symbols"], c["repeated"]))

    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(words_of(text), lambda words: let(lines, lambda kept: measured(words, kept)))


def base_failed(measures: Column) -> Column:
    """Fewer than 50 words, or more than half of them in repeated windows."""
    return (measures["n_words"] < 50) | (100 * measures["n_repeat_words"] > 50 * measures["n_words"])


def at_most(found: Column, trials: Column, share: float) -> Column:
    """Exact probability of ``found`` or fewer hits in ``trials`` if each has chance ``share``."""
    odds = F.log(F.lit(share / (1 - share)))
    first = trials * F.log(F.lit(1 - share))
    return F.aggregate(
        F.sequence(F.lit(0).cast("long"), found),
        F.struct(first.alias("term"), F.lit(0.0).alias("total")),
        lambda s, i: F.struct(
            (s["term"] + F.log((trials - i) / (i + 1.0)) + odds).alias("term"),
            (s["total"] + F.exp(s["term"])).alias("total"),
        ),
        lambda s: s["total"],
    )


def learn_cutoffs(measured: DataFrame, labels: DataFrame, rejection: float, confidence: float) -> DataFrame:
    """The cutoff of each measure in each language, where labelled documents allow one.

    ``measured`` has ``doc_id``, ``lang`` and ``m`` (see :func:`text_measures`);
    ``labels`` has ``doc_id`` and ``quality`` (1: good). Only documents that the base
    rule keeps take part. As many languages as possible, those with most good documents
    first, get cutoffs of their own; each of them, and all others together, must have
    enough good documents to admit a cutoff that loses none.

    A cutoff is admitted if, were its true rate of rejected good documents above
    ``rejection``, so few rejections would have a chance below ``(1 - confidence)``
    divided by the number of measures in all groups. The cutoffs of one measure need no
    further division: they are tested from the highest down, and as each loses all that
    a higher one does, none passes after the first that fails. Of the admitted ones, the
    cutoff that rejects most bad documents is used, five for each good one lost; ties go
    to the higher cutoff. One that catches nothing is left out.

    Returns ``lang`` and ``cutoffs``, a map by measure. The row with a null ``lang`` is
    for all languages without a row.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        F.min("quality").alias("quality")
    )
    marked = measured.where(~base_failed(F.col("m"))).join(known, "doc_id")
    steps = marked.select(
        "lang", "quality",
        F.explode(F.array(*[
            F.struct(F.lit(name).alias("measure"), F.ceil(F.least(F.col("m")[name], F.lit(1.0)) * STEPS).alias("step"))
            for name in MEASURES
        ])).alias("s"),
    ).groupBy("lang", F.col("s.measure").alias("measure"), F.col("s.step").cast("int").alias("step")).agg(
        F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") != 1).alias("bad")
    )
    languages = steps.groupBy("lang").agg(
        F.sum(F.when(F.col("measure") == MEASURES[0], F.col("good")).otherwise(0)).alias("own_good"),
        F.collect_list(F.struct("measure", "step", "good", "bad")).alias("steps"),
    )
    largest = Window.orderBy(F.col("lang").isNull(), F.desc("own_good"), "lang")
    ranked = languages.withColumn("rank", F.row_number().over(largest)).withColumn(
        "other_good", F.coalesce(F.sum("own_good").over(largest.rowsBetween(1, Window.unboundedFollowing)), F.lit(0))
    )
    fewest = F.least("own_good", "other_good")
    provable = F.pow(F.lit(1 - rejection), fewest) * len(MEASURES) * (F.col("rank") + 1) <= 1 - confidence
    grouped = (
        ranked.withColumn("alone", provable)
        .withColumn("tests", len(MEASURES) * (F.count_if("alone").over(Window.partitionBy()) + 1))
        .select(F.when(F.col("alone"), F.col("lang")).alias("lang"), "tests", F.inline("steps"))
        .groupBy("lang", "tests", "measure", "step").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    )
    # A text in step s lies above every cutoff below s.
    filled = grouped.groupBy("lang", "tests", "measure").agg(
        F.sum("good").alias("all_good"),
        F.map_from_entries(F.collect_list(F.struct("step", F.struct("good", "bad")))).alias("by_step"),
    ).select("*", F.explode(F.sequence(F.lit(1), F.lit(STEPS))).alias("at"))
    above = Window.partitionBy("lang", "measure").orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, 0)
    at = F.try_element_at("by_step", F.col("at"))
    tried = filled.select(
        "lang", "tests", "measure", "all_good", ((F.col("at") - 1) / STEPS).alias("cutoff"),
        F.sum(F.coalesce(at["good"], F.lit(0))).over(above).alias("good_lost"),
        F.sum(F.coalesce(at["bad"], F.lit(0))).over(above).alias("bad_found"),
    )
    gain = F.col("bad_found") - 5 * F.col("good_lost")
    few = F.col("good_lost") < rejection * F.col("all_good")
    chance = F.when(few, at_most(F.col("good_lost"), F.col("all_good"), rejection)).otherwise(1.0)
    admitted = few & (gain > 0) & (chance * F.col("tests") <= 1 - confidence)
    return (
        tried.groupBy("lang", "measure")
        .agg(F.max(F.when(admitted, F.struct(gain.alias("gain"), "cutoff")))["cutoff"].alias("cutoff"))
        .groupBy("lang")
        .agg(F.map_from_entries(F.collect_list(
            F.when(F.col("cutoff").isNotNull(), F.struct("measure", "cutoff"))
        )).alias("cutoffs"))
    )


def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    columns: list[str] | None = None,
    rejection: float = 0.005,
    confidence: float = 0.95,
) -> DataFrame:
    """Measure every whole text and decide whether to keep it.

    ``docs`` has ``doc_id``, ``text`` and ``lang``. See :func:`learn_cutoffs` for
    ``rejection`` and ``confidence``, and :func:`text_measures` for the counts.

    Returns all rows with ``columns`` of ``docs`` (all unless named), a struct ``m`` of
    the measures, ``base_failed`` and ``kept``; columns of these names are replaced. A
    null or empty text fails the base rule. Languages with few labels or none, null
    included, share their cutoffs. Repeated rows are judged alike.
    """
    workspace = Workspace(docs.sparkSession, "quality")
    own = {"m", "base_failed", "kept", "_lang", "_id", "_cutoffs"}
    kept = [c for c in (docs.columns if columns is None else columns) if c not in own]
    measured = workspace.store(docs.select(
        *kept, F.col("doc_id").alias("_id"), F.col("lang").alias("_lang"), text_measures(F.col("text")).alias("m")
    ))
    cutoffs = workspace.store(
        learn_cutoffs(
            measured.select(F.col("_id").alias("doc_id"), F.col("_lang").alias("lang"), "m"),
            labels, rejection, confidence,
        ).select(F.col("lang").alias("_lang"), F.col("cutoffs").alias("_cutoffs"))
    )
    small = cutoffs.count() <= BROADCAST_ROWS
    shared = cutoffs.where("_lang is null").first()
    exceeded = F.lit(False)
    for name in MEASURES:
        common = F.lit(shared["_cutoffs"].get(name) if shared else None).cast("double")
        cutoff = F.when(F.col("_cutoffs").isNull(), common).otherwise(F.try_element_at("_cutoffs", F.lit(name)))
        exceeded = exceeded | F.coalesce(F.col("m")[name] > cutoff, F.lit(False))
    return (
        measured.join(F.broadcast(cutoffs) if small else cutoffs, "_lang", "left")
        .withColumn("base_failed", base_failed(F.col("m")))
        .withColumn("kept", ~F.col("base_failed") & ~exceeded)
        .select(*kept, "m", "base_failed", "kept")
    )
