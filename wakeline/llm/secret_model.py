"""Classify strings as random or ordinary identifiers with two character-level Markov chains. Spark built-ins only."""

import json
import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    date_add,
    explode,
    from_json,
    get,
    initcap,
    instr,
    isnotnull,
    length,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    split,
    transform,
    upper,
    when,
    xxhash64,
)

from wakeline.functions.logic import let
from wakeline.llm.documents import sanitize_text

ALPHABET = string.ascii_letters + string.digits + "+/_=-"
TOKEN_CHARACTER = "[A-Za-z0-9+/_=-]"
# State 0 represents both the start of a string and any character outside the alphabet.
NUM_STATES = len(ALPHABET) + 1

# Alphabets commonly used to generate secret keys.
KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.digits + string.ascii_lowercase,
    string.digits + string.ascii_uppercase,
    string.digits + string.ascii_letters,
    string.digits + string.ascii_letters + "+/",
    string.digits + string.ascii_letters + "-_",
)

# Common words in source code identifiers, so the model learns them even when the corpus is plain prose.
IDENTIFIER_WORDS = """
    abstract access account adapter add address application array async attribute auth backup base batch binary block
    buffer build button cache callback change channel check class client close column command config connection content
    context controller count create current data database date debug default delete description directory document
    download element empty encoding engine entry error event exception execute export factory field file filter find
    format function get global group handler header http image import index info input instance interface item job json
    key layout length level library limit list listener load local manager map max message method min model module name
    network next node number object offset open option output package page parameter parse path pool process property
    provider proxy public query queue read record request resource response result return row schema search server
    service session set size source start state status stream string system table target task test text thread time
    timeout type update url user util value version view window worker write
""".split()


@dataclass(frozen=True)
class SecretModel:
    """The log-likelihood ratio (random string vs. identifier) of each state transition, in nats."""

    log_ratios: tuple[float, ...]

    def score(self, token: Column) -> Column:
        """Return the token's log-likelihood ratio, which is positive if the random-string chain fits it better."""
        ratios = from_json(lit(json.dumps(self.log_ratios)), "array<double>")
        return aggregate(
            _encode_transitions(token),
            lit(0.0),
            lambda acc, transition: acc + ratios[transition],
        )


def train_secret_model(samples: DataFrame) -> SecretModel:
    """Fit both chains to rows of ``sample`` and ``is_random``, with add-one smoothing. Rows with a null are skipped.

    Transitions are counted in Spark, so at most ``2 * NUM_STATES ** 2`` rows are collected to the driver.
    """
    labelled = samples.filter(isnotnull("is_random") & (length("sample") > 0))
    transitions = labelled.select(
        col("is_random").cast("boolean"),
        explode(_encode_transitions(col("sample"))).alias("step"),
    )
    counts, totals = Counter(), Counter()
    for is_random, transition, count in (
        transitions.groupBy("is_random", "step").count().collect()
    ):
        counts[is_random, transition] = count
        totals[is_random, transition // NUM_STATES] += count

    def log_probability(is_random: bool, transition: int) -> float:
        return math.log(
            (counts[is_random, transition] + 1)
            / (totals[is_random, transition // NUM_STATES] + NUM_STATES)
        )

    ratios = (
        log_probability(True, i) - log_probability(False, i)
        for i in range(NUM_STATES**2)
    )
    return SecretModel(tuple(round(ratio, 2) for ratio in ratios))


def generate_labelled_samples(docs: DataFrame, sample_size: int = 20_000) -> DataFrame:
    """Generate up to about ``3 * sample_size`` rows of ``sample`` and ``is_random`` for an unlabelled corpus.

    A third are random strings. The rest are identifiers in common naming styles, built half from ``IDENTIFIER_WORDS``
    and half from words in sampled documents. All random choices are hash-based, so the output is deterministic.
    """
    seeds = docs.sparkSession.range(sample_size).select(xxhash64("id").alias("seed"))
    vocabulary = split(lit(" ".join(IDENTIFIER_WORDS)), " ")
    synthetic = seeds.withColumn(
        "words", array(*(_random_choice(vocabulary, f"word {i}") for i in range(3)))
    )
    phrases = synthetic.unionByName(_sample_corpus_phrases(docs, sample_size))
    identifiers = phrases.select(
        _random_identifier(col("words")).alias("sample"), lit(False).alias("is_random")
    )
    return identifiers.union(seeds.select(_random_string(), lit(True)))


def _encode_transitions(token: Column) -> Column:
    """Encode each character's state transition as ``previous_state * NUM_STATES + state``."""

    def encode(states: Column) -> Column:
        return transform(
            states,
            lambda state, i: coalesce(get(states, i - 1), lit(0)) * NUM_STATES + state,
        )

    return let(
        transform(split(token, ""), lambda char: instr(lit(ALPHABET), char)), encode
    )


def _random_index(num_choices: Column | int, salt: Column | str) -> Column:
    """Return a pseudorandom integer in ``[0, num_choices)`` derived from the row's ``seed`` and the given ``salt``."""
    return pmod(xxhash64("seed", lit(salt)), lit(num_choices)).cast("int")


def _random_choice(choices: Column, salt: str) -> Column:
    return choices[_random_index(size(choices), salt)]


def _random_string() -> Column:
    alphabet = _random_choice(lit(list(KEY_ALPHABETS)), "alphabet")
    positions = sequence(lit(1), 16 + _random_index(32, "length"))
    chars = transform(
        positions,
        lambda pos: alphabet.substr(1 + _random_index(length(alphabet), pos), lit(1)),
    )
    return array_join(chars, "")


def _random_identifier(words: Column) -> Column:
    capitalized = transform(words, lambda word: initcap(word))
    styles = array(
        *(
            array_join(parts, separator)
            for parts in (words, capitalized)
            for separator in ("", "_", "-", "/")
        ),
        upper(array_join(words, "_")),
        concat(words[0], capitalized[1], capitalized[2]),
    )
    date = date_add(lit("1990-01-01").cast("date"), _random_index(15_000, "day")).cast(
        "string"
    )
    number = _random_choice(
        array(
            date,
            *(
                _random_index(10**digits, "number").cast("string")
                for digits in (1, 2, 4, 9)
            ),
        ),
        "kind",
    )
    suffix = when(
        _random_index(4, "numbered") == 0,
        concat(_random_choice(lit(["", "_", "-", "/", "="]), "link"), number),
    )
    return concat_ws("", _random_choice(styles, "style"), suffix)


def _sample_corpus_phrases(docs: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` distinct phrases of three lowercase ``words`` from about ``limit / 10`` documents."""
    sampled_docs = docs.filter(
        pmod(xxhash64("doc_id", "text"), lit(1 + 10 * docs.count() // limit)) == 0
    )
    trigrams = regexp_extract_all(
        sanitize_text(), lit(r"\b[a-z]{2,24} [a-z]{2,24} [a-z]{2,24}\b"), 0
    )
    phrases = sampled_docs.select(explode(trigrams).alias("run")).distinct()
    return (
        phrases.select(xxhash64("run").alias("seed"), split("run", " ").alias("words"))
        .sort("seed")
        .limit(limit)
    )
