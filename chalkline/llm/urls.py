"""URL filtering: apply explicit rules first, then fall back to naive Bayes over the tokens of the host and path.

Names such as ``bestcasinobonus`` are segmented into words with the Viterbi algorithm under a unigram model. Word
counts and token weights are kept as DataFrames and joined, so neither has a size limit.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.llm.frames import settle
from chalkline.operators.joins import selective_salted_join

# Default blocklist, used when no labelled examples are given. Covers gambling, drug sales, adult content,
# advertising trackers, fraud and piracy.
BLOCKED_WORDS = """
    bets betting casino casinos gambling jackpot poker roulette slots
    cialis pills viagra
    adult escort escorts porn xxx
    ads adserver popunder
    keygen malware phishing scam spam warez
""".split()

# Words that are much more common in URLs than in prose.
COMMON_URL_WORDS = """
    best blog bonus buy cheap click com example free home live mail net news online org play shop site store top
    track web win www
""".split()

_MAX_WORD_LENGTH = 24
# Matches runs of letters, capped at the maximum length of a DNS label.
_NAME_PATTERN = r"\p{L}{1,63}"
_LISTED_WORD_FREQUENCY = 1e-4
_UNKNOWN_LETTER_COST = math.log(10)


def extract_page_text(html: Column | str) -> Column:
    """Extract the approximate visible text of an HTML page, which is accurate enough for word counts."""
    return F.regexp_replace(
        html, r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*+>|&#?\w{1,8};", " "
    )


def count_words(docs: DataFrame) -> DataFrame:
    """Return the ``count`` of each lower-cased ``word`` in the ``text`` column across all documents."""
    words = docs.select(
        F.explode(F.regexp_extract_all("text", F.lit(_NAME_PATTERN), 0)).alias("word")
    )
    return (
        words.groupBy(F.lower("word").alias("word"))
        .count()
        .filter(F.length("word") <= _MAX_WORD_LENGTH)
    )


def segment_name(name: str, counts: Mapping[str, int], total: int) -> list[str]:
    """Split ``name`` into its most likely word sequence. Out-of-vocabulary words are penalised by length."""
    best, log_total = [(0.0, 0)], math.log(total)
    for end in range(1, len(name) + 1):
        candidates = []
        for start in range(end):
            count = counts.get(name[start:end])
            cost = (
                log_total - math.log(count)
                if count
                else log_total + (end - start) * _UNKNOWN_LETTER_COST
            )
            candidates.append((best[start][0] + cost, start))
        best.append(min(candidates))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def segment_names(
    names: DataFrame, counts: DataFrame, listed_words: Sequence[str] = ()
) -> DataFrame:
    """Segment each distinct ``name`` into ``words``. ``listed_words`` get a minimum frequency in any corpus."""
    total = max(
        counts.agg(F.sum("count")).first()[0] or 0, round(1 / _LISTED_WORD_FREQUENCY)
    )
    min_counts = dict.fromkeys(listed_words, round(total * _LISTED_WORD_FREQUENCY))

    def segment_batch(name_batch: pa.Array, lattice_batch: pa.Array) -> pa.Array:
        segmentations = []
        for name, lattice in zip(name_batch.to_pylist(), lattice_batch.to_pylist()):
            word_counts = {
                word: max(count, min_counts.get(word, 0)) for word, count in lattice
            }
            segmentations.append(segment_name(name, min_counts | word_counts, total))
        return pa.array(segmentations, pa.list_(pa.string()))

    lengths = F.sequence(
        F.lit(1),
        F.least(F.lit(_MAX_WORD_LENGTH), F.length("name") - F.col("start") + 1),
    )
    substrings = (
        settle(names.select("name").distinct())
        .withColumn("start", F.explode(F.sequence(F.lit(1), F.length("name"))))
        .withColumn("size", F.explode(lengths))
        .select(
            "name", F.substring("name", F.col("start"), F.col("size")).alias("word")
        )
    )
    lattice = F.map_from_entries(
        F.collect_set(F.when(F.col("count") > 0, F.struct("word", "count")))
    )
    lattices = (
        selective_salted_join(substrings, counts, ["word"], ["name"])
        .groupBy("name")
        .agg(lattice.alias("lattice"))
    )
    return lattices.select(
        "name",
        F.arrow_udf(segment_batch, "array<string>")("name", "lattice").alias("words"),
    )


def _parse_host_and_path() -> list[Column]:
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    letters = "abcdefghijklmnopqrstuvwxyz"
    return [
        F.translate(host, letters.upper(), letters).alias("host"),
        path.alias("path"),
    ]


def _longest_matching_rule(rules: Mapping[str, str]) -> Column:
    """Return the longest matching rule and its verdict. Ties go to the rule with the longer host."""
    candidates = []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule), -len(rule.partition("/")[0]))
    ):
        host, slash, path = rule.partition("/")
        is_match = F.concat(F.lit("."), "host").endswith(f".{host}") & F.col(
            "path"
        ).startswith(slash + path)
        candidates.append(
            F.when(
                is_match,
                F.struct(
                    F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict")
                ),
            )
        )
    return F.coalesce(
        *candidates, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _fit_naive_bayes(tokens: DataFrame, labels: DataFrame) -> tuple[DataFrame, float]:
    """Fit multinomial naive Bayes and return the ``evidence`` (summed weights) per ``address`` and the prior log-odds.

    Smoothing is proportional to class size, so that rare words don't bias the score towards the minority class.
    """
    blocked = F.count_if("blocked").alias("blocked")
    allowed = F.count_if(~F.col("blocked")).alias("allowed")
    counts = settle(
        tokens.join(labels, "address").groupBy("word").agg(blocked, allowed)
    )
    n_blocked, n_allowed = (
        (total or 0) + 1
        for total in counts.agg(F.sum("blocked"), F.sum("allowed")).first()
    )
    blocked_share = n_blocked / (n_blocked + n_allowed)
    weight = F.log1p(F.col("blocked") / blocked_share) - F.log1p(
        F.col("allowed") / (1 - blocked_share)
    )
    # Cast to decimal so the sum is deterministic regardless of row order.
    weights = counts.select("word", weight.cast("decimal(8,5)").alias("weight"))
    weighted_tokens = selective_salted_join(
        tokens, weights, ["word"], ["address"], "inner"
    )
    class_sizes = labels.agg(blocked, allowed).first()
    evidence = weighted_tokens.groupBy("address").agg(
        F.sum("weight").cast("double").alias("evidence")
    )
    return evidence, math.log((class_sizes.blocked + 1) / (class_sizes.allowed + 1))


def classify_urls(
    pages: DataFrame,
    counts: DataFrame,
    rules: Mapping[str, str],
    examples: DataFrame | None = None,
    blocked_words: Sequence[str] = tuple(BLOCKED_WORDS),
) -> DataFrame:
    """Assign each row of ``pages`` (``page_id``, ``url``) a ``verdict`` of ``allow`` or ``block``.

    ``rules`` maps a host and path prefix, such as ``example.org/es/``, to a verdict. A rule matches its host and
    all subdomains, and the longest match is returned as ``rule``. A page with no matching rule is blocked if its
    ``block_score``, the classifier's probability, exceeds 0.5. ``counts`` is the output of ``count_words``. The
    classifier is trained on ``examples`` (``url``, ``blocked``). If omitted, it is trained on all page URLs,
    labelling those that contain any of ``blocked_words`` as blocked, and so also learns co-occurring words.

    The ``host`` runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A to Z lower-cased, and the
    ``path`` from there to ``?`` or ``#``. For a null URL, or one without ``://``, both are empty and the score is
    the prior. Each input row produces exactly one output row, regardless of its id. Other columns are ignored.
    """
    if not set(rules.values()) <= {"allow", "block"}:
        raise ValueError("a rule's verdict is allow or block")
    address = F.unhex(F.md5(F.concat("host", "path"))).alias("address")
    parsed = settle(
        pages.select("page_id", *_parse_host_and_path()).select("*", address)
    )
    all_urls = parsed.drop("page_id")
    if examples is not None:
        examples = (
            examples.filter("blocked IS NOT NULL")
            .select("blocked", *_parse_host_and_path())
            .select("*", address)
        )
        all_urls = all_urls.union(examples.drop("blocked"))

    names = F.regexp_extract_all(
        F.lower(F.concat("host", "path")), F.lit(_NAME_PATTERN), 0
    )
    url_names = settle(
        all_urls.distinct().select("address", F.explode(names).alias("name"))
    )
    segmentations = segment_names(
        url_names, settle(counts), [*blocked_words, *COMMON_URL_WORDS]
    )
    tokens = selective_salted_join(
        url_names, segmentations, ["name"], ["address"], "inner"
    )
    tokens = settle(tokens.select("address", F.explode("words").alias("word")))
    if examples is None:
        labels = tokens.groupBy("address").agg(
            F.bool_or(F.col("word").isin(list(blocked_words))).alias("blocked")
        )
    else:
        labels = examples.select("address", "blocked").distinct()
    evidence, prior = _fit_naive_bayes(tokens, labels)

    log_odds = prior + F.coalesce("evidence", F.lit(0.0))
    scored = selective_salted_join(
        parsed, evidence, ["address"], ["page_id"]
    ).withColumn("fit", _longest_matching_rule(rules))
    verdict = F.coalesce(
        "fit.verdict", F.when(log_odds > 0, "block").otherwise("allow")
    ).alias("verdict")
    score = (1 / (1 + F.exp(-log_odds))).alias("block_score")
    return scored.select("page_id", "host", "path", "fit.rule", verdict, score)
