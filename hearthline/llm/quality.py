"""Document-level and host-level quality filters, implemented in pure Spark SQL.

If most of a host's documents fail a rule, all of its documents are rejected. Each host's failure rate is first
shrunk towards the global rate with a beta prior fitted to all hosts, so that a host is not rejected on a small
sample such as two bad pages out of three.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from hearthline.frames import aggregate, with_columns
from hearthline.functions.literals import literal
from hearthline.functions.sizes import quote_identifier
from hearthline.llm.corpus import exclude_texts
from hearthline.llm.expressions import TEXT_EXPR, let
from hearthline.operators.joins import join_lookup
from hearthline.scratch import materialize, materialize_with_metric, release

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_NGRAM_SIZE = 3

# Bounds on the prior's effective sample size, which would otherwise be infinite if hosts differ only by chance.
MIN_PRIOR_STRENGTH = 2.0
MAX_PRIOR_STRENGTH = 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for a document's quality metrics and a host's smoothed failure rate."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_duplicate_line_percent: int = 50
    max_symbols_per_100_words: int = 10
    min_mean_word_chars: int = 2
    max_mean_word_chars: int = 20
    max_host_failure_rate: float = 0.5

    def failures(self) -> dict[str, str]:
        """Map each document rule to a SQL predicate over the metric columns that is true when the rule fails."""
        word_chars_range = f"{self.min_mean_word_chars} * n_words AND {self.max_mean_word_chars} * n_words"
        return {
            "too_short": f"n_words < {self.min_words}",
            "repetitive": f"100 * n_repeat_words > {self.max_repeat_percent} * n_words",
            "duplicate_lines": f"100 * n_dup_lines > {self.max_duplicate_line_percent} * n_lines",
            "symbols": f"100 * n_symbols > {self.max_symbols_per_100_words} * n_words",
            "word_length": f"word_chars NOT BETWEEN {word_chars_range}",
        }


def evaluate_documents(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    host: str = "source",
    id_column: str = "doc_id",
) -> DataFrame:
    """Return each document's quality metrics, ``failed_rules``, host-level result and ``kept`` flag.

    ``kept`` is true if the document passes every rule and its host is not rejected.

    Words are split on ASCII whitespace, and blank lines are not counted. The metrics are ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_lines``, ``n_dup_lines`` (lines equal to an earlier line) and
    ``n_repeat_words`` (words in a trigram that occurs more than once in the text).

    Every input row produces one output row and counts towards its host, even if it is a duplicate or has a null
    id; other columns are ignored. A null text has no words and fails as too short. If the host is null, only the
    document rules apply.
    """
    texts = documents.selectExpr(
        f"{quote_identifier(id_column)} AS id",
        f"string({quote_identifier(host)}) AS host",
        f"{TEXT_EXPR} AS text",
    )
    failed_rules_sql = ", ".join(
        f"if({predicate}, '{name}', NULL)"
        for name, predicate in rules.failures().items()
    )
    metrics = texts.selectExpr(
        "id", "host", f"inline(array({_quality_metrics('text')}))"
    )
    evaluated = materialize(
        with_columns(metrics, failed_rules=f"array_compact(array({failed_rules_sql}))")
    )
    return join_lookup(
        evaluated, evaluate_hosts(evaluated, rules), ["host"], "left"
    ).selectExpr(
        f"id AS {quote_identifier(id_column)}",
        *evaluated.columns[1:],
        "host_failure_rate",
        "host_rejected IS TRUE AS host_rejected",
        "size(failed_rules) = 0 AND host_rejected IS NOT TRUE AS kept",
    )


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Return the documents that ``evaluate_documents`` marks as ``kept``, with all their original columns."""
    key_sql = f"unhex(sha2(concat(to_json(array(string({quote_identifier(host)}))), {TEXT_EXPR}), 256))"
    keyed = documents.selectExpr(
        f"{key_sql} AS text_key", f"{quote_identifier(host)} AS host", "text"
    )
    rejected = evaluate_documents(keyed, rules, "host", "text_key").filter("NOT kept")
    return exclude_texts(
        documents, materialize(rejected.select("text_key").distinct()), key_sql
    )


def evaluate_hosts(
    evaluated: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate (host, failed_rules) rows by host into failure counts, a smoothed failure rate and a rejection flag."""
    rule_count_exprs = {
        name: f"count_if(array_contains(failed_rules, '{name}'))"
        for name in rules.failures()
    }
    counts = aggregate(
        evaluated.filter("host IS NOT NULL"),
        ["host"],
        documents="count(*)",
        failures="count_if(size(failed_rules) > 0)",
        **rule_count_exprs,
    )
    moments_sql = "count(*), sum(documents), sum(failures), sum(pow(documents, 2)), sum(pow(failures, 2) / documents)"
    counts, moments = materialize_with_metric(counts, f"struct({moments_sql})")
    alpha, beta = fit_beta_prior(*moments)
    rate_sql = f"round((failures + {literal(alpha)}) / (documents + {literal(alpha + beta)}), 9)"
    rejected_sql = f"{rate_sql} > {literal(rules.max_host_failure_rate)}"
    host_results = materialize(
        with_columns(counts, host_failure_rate=rate_sql, host_rejected=rejected_sql)
    )
    release(counts)
    return host_results


def fit_beta_prior(
    n_hosts: int,
    n_documents: int,
    n_failures: int,
    sum_squared_sizes: float,
    sum_weighted_squared_rates: float,
) -> tuple[float, float]:
    """Fit a beta prior to the hosts' failure rates by the method of moments and return (alpha, beta).

    The variance between hosts, minus the variance expected from sampling alone, gives the intraclass correlation
    of documents within a host, which determines the prior's effective sample size (Kleinman, 1973).
    """
    if not n_hosts:
        return 1.0, 1.0
    mean = n_failures / n_documents
    denominator = n_documents - sum_squared_sizes / n_documents - (n_hosts - 1)
    strength = MAX_PRIOR_STRENGTH
    if 0 < mean < 1 and denominator > 0:
        chi_squared = (sum_weighted_squared_rates - n_documents * mean**2) / (
            mean * (1 - mean)
        )
        correlation = (chi_squared - (n_hosts - 1)) / denominator
        if correlation > 0:
            strength = min(
                max(1 / correlation - 1, MIN_PRIOR_STRENGTH), MAX_PRIOR_STRENGTH
            )
    return mean * strength, (1 - mean) * strength


def _quality_metrics(text: str) -> str:
    fields = {
        "n_words": "size(words)",
        "word_chars": "length(array_join(words, ''))",
        "n_symbols": f"regexp_count({text}, {literal(SYMBOL_PATTERN)})",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _count_repeated_words("words"),
    }
    return let(
        "struct("
        + ", ".join(f"bigint({sql}) AS {name}" for name, sql in fields.items())
        + ")",
        words=rf"array_remove(split({text}, r'\s+'), '')",
        lines=rf"filter(split({text}, '\n'), line -> line RLIKE r'\S')",
    )


def _count_repeated_words(words: str) -> str:
    """Build SQL that counts the words covered by repeated n-grams, by sorting the n-grams within each row.

    Each n-gram is packed into an integer, with its hash in the high bits and its position in the low bits. Sorting
    these is cheap and rules out nearly all n-grams. The few with a duplicate hash are then compared as strings.
    """
    ngram_sql = ", ".join(
        f"{words}[start + {offset}]" for offset in range(REPEAT_NGRAM_SIZE)
    )
    last_start = f"size({words}) - {REPEAT_NGRAM_SIZE}"
    hashes_sql = f"transform(sequence(0, {last_start}), start -> shiftleft(xxhash64({ngram_sql}), 32) + start)"
    positions_sql = f"sequence(gram.start, gram.start + {REPEAT_NGRAM_SIZE - 1})"
    count_sql = let(
        f"size(array_distinct(flatten(transform(repeats, gram -> {positions_sql}))))",
        hashes=f"sort_array({hashes_sql})",
        suspects=f"transform({_filter_adjacent_duplicates('hashes', 'shiftright({}, 32)')}, packed -> int(packed & {2**31 - 1}))",
        grams=f"sort_array(transform(suspects, start -> struct(concat_ws(' ', {ngram_sql}) AS joined, start AS start)))",
        repeats=_filter_adjacent_duplicates("grams", "{}.joined"),
    )
    return f"if({last_start} < 1, 0, {count_sql})"


def _filter_adjacent_duplicates(sorted_array: str, key_template: str) -> str:
    """Build SQL that keeps the elements of a sorted array whose key equals that of an adjacent element.

    ``key_template`` is a format string that produces the key expression for an element.
    """
    adjacent_keys = ", ".join(
        key_template.format(f"get({sorted_array}, place {offset})")
        for offset in ("- 1", "+ 1")
    )
    return f"filter({sorted_array}, (element, place) -> {key_template.format('element')} IN ({adjacent_keys}))"
