"""Predict whether a contract will be deleted, based on its payload.

The model sums per-token weights to produce log-odds. It is stored as a table, fitted with a single aggregation and
applied with a join, so the vocabulary size is not limited.
"""

import logging
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.operators.joins import join_lookup
from rowtide.operators.ordered import scan_in_order, sum_before
from rowtide.schema import KEY_COLUMN, PAYLOAD_COLUMNS
from rowtide.scratch import materialize
from rowtide.sources.results import save_result

log = logging.getLogger(__name__)

# A token is either a JSON flag with its value or a single word.
_TOKEN_PATTERN = r'\w++"\s*+:\s*+"(?:true|false)|[\p{L}\p{N}_]++'
# The intercept is stored as the weight of a token added to every contract.
_INTERCEPT = "intercept"
# The lasso penalty, in standard errors of a token's effect.
_L2_PENALTY = 2.5
# Decimal addition is order-independent, so identical payloads get identical scores.
_WEIGHT_TYPE = "decimal(18, 9)"


def label_deletions(
    dump: DataFrame, deletes: DataFrame, dump_sequence: int
) -> DataFrame:
    """Add a ``deleted`` label to each dump row, true if ``deletes`` has a matching record after the dump."""
    later_deletes = deletes.filter(F.col("log_sequence") > dump_sequence)
    deleted_keys = later_deletes.select(
        KEY_COLUMN, F.lit(True).alias("deleted")
    ).distinct()
    return dump.join(deleted_keys, KEY_COLUMN, "left").fillna({"deleted": False})


def payload_tokens() -> Column:
    """Extract the distinct payload tokens, each prefixed with its column name. Malformed JSON is also tokenized."""

    def tokenize_column(name: str) -> Column:
        words = F.regexp_extract_all(
            F.coalesce(F.nullif(name, F.lit("")), F.lit("blank")),
            F.lit(_TOKEN_PATTERN),
            0,
        )
        return F.transform(
            F.array_distinct(words), lambda word: F.concat(F.lit(f"{name}:"), word)
        )

    return F.concat(*(tokenize_column(name) for name in PAYLOAD_COLUMNS))


def fit_deletion_model(examples: DataFrame) -> DataFrame:
    """Fit a ``weight`` per ``token`` from the ``tokens`` and ``deleted`` columns, omitting zero weights.

    Each weight is the first Newton step of a logistic regression on that token, shrunk towards zero by a lasso penalty.
    """
    # Laplace smoothing keeps the fit finite when one class is absent.
    (base_rate,) = examples.selectExpr(
        "(count_if(deleted) + 1) / (count(*) + 2)"
    ).first()
    gradient = F.count_if("deleted") - F.count("*") * base_rate
    fisher_info = F.count("*") * base_rate * (1 - base_rate)
    shrunk_gradient = F.signum(gradient) * F.greatest(
        F.abs(gradient) - _L2_PENALTY * F.sqrt(fisher_info), F.lit(0)
    )
    tokens = examples.select(F.explode("tokens").alias("token"), "deleted")
    weights = (
        tokens.groupBy("token")
        .agg((shrunk_gradient / (fisher_info + 1)).alias("weight"))
        .filter("weight != 0")
    )
    log_odds = F.lit(math.log(base_rate / (1 - base_rate)))
    intercept = examples.sparkSession.range(1, numPartitions=1).select(
        F.lit(_INTERCEPT), log_odds
    )
    return weights.union(intercept).withColumn(
        "weight", F.col("weight").cast(_WEIGHT_TYPE)
    )


def score_contracts(model: DataFrame, contracts: DataFrame) -> DataFrame:
    """Replace each contract's ``tokens`` (from :func:`payload_tokens`) with ``score``, its deletion probability."""
    group_columns = [name for name in contracts.columns if name != "tokens"]
    digests = F.transform(
        F.array_append("tokens", _INTERCEPT), lambda token: F.md5(token)
    )
    tokens = contracts.select(*group_columns, F.explode(digests).alias("digest"))
    weighted_tokens = join_lookup(
        tokens, model.select(F.md5("token").alias("digest"), "weight"), ["digest"]
    )
    return weighted_tokens.groupBy(*group_columns).agg(
        F.expr("1 / (1 + exp(-sum(weight))) AS score")
    )


def compute_roc_auc(predictions: DataFrame) -> DataFrame:
    """Return one row with the ``deleted`` and ``kept`` counts and the exact ROC AUC. Tied scores count as half."""
    counts_by_score = predictions.groupBy("score").agg(
        F.expr("count_if(deleted) AS deleted"), F.expr("count_if(NOT deleted) AS kept")
    )
    return scan_in_order(
        counts_by_score, [], ["score"], {"kept_below": sum_before(F.col("kept"))}
    ).selectExpr(
        "sum(deleted) AS deleted",
        "sum(kept) AS kept",
        "try_divide(sum(deleted * (kept_below + kept / 2)), double(sum(deleted)) * sum(kept)) AS area_under_roc",
    )


def train_and_evaluate(
    labelled_contracts: DataFrame, output_dir: str, num_folds: int = 5
) -> DataFrame:
    """Train the model with one of ``num_folds`` folds held out, and return the holdout scores.

    Folds are assigned by the CRC-32 of the contract id. Saves ``model``, ``scores`` and ``quality`` under
    ``output_dir``.
    """
    is_holdout = F.crc32(F.col(KEY_COLUMN).cast("binary")) % num_folds == 0
    examples = materialize(
        labelled_contracts.select(
            KEY_COLUMN, "deleted", payload_tokens().alias("tokens")
        )
    )
    model = save_result(
        fit_deletion_model(examples.filter(~is_holdout)), f"{output_dir}/model"
    )
    scores = save_result(
        score_contracts(model, examples.filter(is_holdout)), f"{output_dir}/scores"
    )
    log.info(
        "Held-out quality: %s",
        save_result(compute_roc_auc(scores), f"{output_dir}/quality").first(),
    )
    return scores
