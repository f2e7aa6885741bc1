"""Runnable spam-classification queries over a folder of input tables.

Each function takes ``(spark, tables_dir)`` and reads ``mail_lines``.  The
``*_SQL`` constants restate the exactly-defined results in SQL over a view
named ``mail_lines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import text as TF
from tessera.operators import text as X
from tessera.operators.evaluate import classification_metrics, confusion_counts
from tessera.session import work_path
from tessera.sources import tables
from tessera.sources.sinks import write_quarantine


def labelled_mail_corpus(spark: SparkSession, tables_dir: str, unknown_path: str | None = None) -> DataFrame:
    """The four message files as one corpus; lines of other files are written aside."""
    corpus, unknown = X.split_corpus(tables.mail_lines(spark, tables_dir))
    write_quarantine(unknown, unknown_path or work_path(spark, "quarantine", "mail_lines"))
    return corpus


def _corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.split_corpus(tables.mail_lines(spark, tables_dir))[0]


def _masked(spark: SparkSession, tables_dir: str, mask) -> DataFrame:
    lines = tables.mail_lines(spark, tables_dir)
    return lines.select("msg_id", mask(F.col("body")).alias("masked"))


def mask_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _masked(spark, tables_dir, TF.mask_emails)


def mask_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _masked(spark, tables_dir, TF.mask_urls)


def mask_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _masked(spark, tables_dir, TF.mask_currency)


def mask_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _masked(spark, tables_dir, TF.mask_numbers)


def normalized_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = tables.mail_lines(spark, tables_dir)
    return lines.select("msg_id", TF.normalize(F.col("body")).alias("normalized"))


def message_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = tables.mail_lines(spark, tables_dir)
    return lines.select("msg_id", TF.tokenize(TF.normalize(F.col("body"))).alias("tokens"))


def message_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.with_terms(tables.mail_lines(spark, tables_dir)).select("msg_id", "terms")


def hashed_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.hashed_term_counts(X.with_terms(_corpus(spark, tables_dir)))


def _idf_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, int]:
    corpus = X.with_terms(_corpus(spark, tables_dir))
    counts = X.hashed_term_counts(corpus)
    training = corpus.where("is_train")
    n_train = training.count()
    return counts, X.term_idf(X.hashed_term_counts(training), n_train), n_train


def term_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _idf_inputs(spark, tables_dir)[1]


def tf_idf_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts, idf, n_train = _idf_inputs(spark, tables_dir)
    return X.tf_idf(counts, idf, n_train)


def _featurized(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.featurize(X.with_terms(_corpus(spark, tables_dir)).select("msg_id", "label", "is_train", "terms"))


def _scores(spark: SparkSession, tables_dir: str, estimator) -> DataFrame:
    """Fit on cached training features, release the cache, score the test rows lazily."""
    featurized = _featurized(spark, tables_dir)
    train = featurized.where("is_train").cache()
    model = estimator.fit(train)
    train.unpersist()
    return X.score(model, featurized.where(~F.col("is_train")))


def logistic_spam_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scores(spark, tables_dir, X.logistic_regression())


def svm_spam_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scores(spark, tables_dir, X.linear_svm())


def spam_score_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area under the ROC curve of each model's margins on test messages.

    Unlike the area of 0/1 predictions, this ranks test messages by score,
    so it measures how well each model orders spam above the rest.
    """
    featurized = _featurized(spark, tables_dir).cache()
    train, test = featurized.where("is_train"), featurized.where(~F.col("is_train"))
    rows = []
    for name, estimator in (("logistic", X.logistic_regression()), ("svm", X.linear_svm())):
        scored = X.score(estimator.fit(train), test)
        rows.append((name, scored.count(), X.roc_auc(scored)))
    featurized.unpersist()
    return spark.createDataFrame(rows, "model string, n_scored bigint, auc double")


def misclassified_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    scores = logistic_spam_scores(spark, tables_dir)
    wrong = scores.where(F.col("prediction") != F.col("label")).select("msg_id", "prediction")
    return _corpus(spark, tables_dir).join(wrong, "msg_id").select(
        "msg_id", "file_name", "body", "label", "prediction"
    )


def _rule_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    test = _corpus(spark, tables_dir).where(~F.col("is_train"))
    return test.select("label", X.keyword_rule(TF.normalize(F.col("body"))).alias("prediction"))


def rule_confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return confusion_counts(_rule_scored(spark, tables_dir))


def rule_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classification_metrics(rule_confusion_matrix(spark, tables_dir)).select(
        "accuracy", "precision", "recall", "roc_area"
    )


def split_overlap_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    corpus = _corpus(spark, tables_dir).withColumn("normalized", TF.normalize(F.col("body")))
    return X.split_overlap(corpus)


def repeated_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.repeated_lines(tables.mail_lines(spark, tables_dir))


def top_spam_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    train = X.with_terms(_corpus(spark, tables_dir).where("is_train"))
    return X.top_spam_terms(train)


# ---------------------------------------------------------------------------
# Expected results stated in SQL (DuckDB dialect over a view named mail_lines)
# ---------------------------------------------------------------------------

_EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]+"
_URL = r"https?\S+|\w+\.[A-Za-z]{2,4}\S*"
_CURRENCY = r"[£$€₹]"
_NUMBER = r"\d+(\.\d+)?"

MASK_EMAILS_SQL = f"SELECT msg_id, regexp_replace(body, '{_EMAIL}', 'normalizedEmail', 'g') AS masked FROM mail_lines"
MASK_URLS_SQL = f"SELECT msg_id, regexp_replace(body, '{_URL}', 'normalizedURL', 'g') AS masked FROM mail_lines"
MASK_CURRENCY_SQL = (
    f"SELECT msg_id, regexp_replace(body, '{_CURRENCY}', 'normalizedCurrency', 'g') AS masked FROM mail_lines"
)
MASK_NUMBERS_SQL = f"SELECT msg_id, regexp_replace(body, '{_NUMBER}', 'normalizedNumbers', 'g') AS masked FROM mail_lines"

_NORMALIZED_EXPR = (
    "lower(regexp_replace(regexp_replace(regexp_replace(regexp_replace(body, "
    f"'{_EMAIL}', 'normalizedEmail', 'g'), '{_URL}', 'normalizedURL', 'g'), "
    f"'{_CURRENCY}', 'normalizedCurrency', 'g'), '{_NUMBER}', 'normalizedNumbers', 'g'))"
)

NORMALIZED_MESSAGES_SQL = f"SELECT msg_id, {_NORMALIZED_EXPR} AS normalized FROM mail_lines"

MESSAGE_TOKENS_SQL = f"""
SELECT msg_id, list_filter(regexp_split_to_array({_NORMALIZED_EXPR}, '\\s+|[,.()"]'), lambda t: t <> '') AS tokens
FROM mail_lines"""

_CORPUS = """
corpus AS (
  SELECT msg_id, file_name, body,
         CAST(CASE WHEN starts_with(file_name, 'spam_') THEN 1.0 ELSE 0.0 END AS DOUBLE) AS label,
         ends_with(file_name, '_training.txt') AS is_train
  FROM mail_lines
  WHERE file_name IN ('spam_training.txt', 'spam_testing.txt', 'nospam_training.txt', 'nospam_testing.txt'))"""

LABELLED_MAIL_CORPUS_SQL = f"WITH {_CORPUS} SELECT * FROM corpus"

_RULE = f"""{_CORPUS},
scored AS (
  SELECT label, CASE WHEN contains({_NORMALIZED_EXPR}, 'normalizedcurrency')
                       OR contains({_NORMALIZED_EXPR}, 'normalizedurl') THEN 1.0 ELSE 0.0 END AS prediction
  FROM corpus WHERE NOT is_train),
counts AS (
  SELECT count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
         count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn
  FROM scored)"""

RULE_CONFUSION_MATRIX_SQL = f"WITH {_RULE} SELECT tp, fn, fp, tn FROM counts"

RULE_METRICS_SQL = f"""WITH {_RULE}
SELECT CAST(tp + tn AS DOUBLE) / nullif(tp + fn + fp + tn, 0) AS accuracy,
       CAST(tp AS DOUBLE) / nullif(tp + fp, 0) AS precision,
       CAST(tp AS DOUBLE) / nullif(tp + fn, 0) AS recall,
       (CAST(tp AS DOUBLE) / nullif(tp + fn, 0) + CAST(tn AS DOUBLE) / nullif(tn + fp, 0)) / 2 AS roc_area
FROM counts"""

SPLIT_OVERLAP_MESSAGES_SQL = f"""WITH {_CORPUS},
texts AS (SELECT regexp_replace({_NORMALIZED_EXPR.replace('body', 'c.body')}, '^\\s+|\\s+$', '', 'g') AS text,
                 is_train, label FROM corpus c)
SELECT text, count(*) FILTER (WHERE is_train) AS n_train, count(*) FILTER (WHERE NOT is_train) AS n_test,
       count(*) FILTER (WHERE label = 1) AS n_spam, count(*) FILTER (WHERE label = 0) AS n_ham
FROM texts WHERE text IS NOT NULL AND text <> ''
GROUP BY text HAVING n_train > 0 AND n_test > 0"""

REPEATED_MESSAGES_SQL = """
SELECT file_name, body, count(*) AS n_copies, min(msg_id) AS first_msg_id
FROM mail_lines GROUP BY file_name, body HAVING count(*) > 1"""

EXPECTED_SQL = {
    "mask_emails": MASK_EMAILS_SQL,
    "mask_urls": MASK_URLS_SQL,
    "mask_currency": MASK_CURRENCY_SQL,
    "mask_numbers": MASK_NUMBERS_SQL,
    "normalized_messages": NORMALIZED_MESSAGES_SQL,
    "message_tokens": MESSAGE_TOKENS_SQL,
    "labelled_mail_corpus": LABELLED_MAIL_CORPUS_SQL,
    "rule_confusion_matrix": RULE_CONFUSION_MATRIX_SQL,
    "rule_metrics": RULE_METRICS_SQL,
    "split_overlap_messages": SPLIT_OVERLAP_MESSAGES_SQL,
    "repeated_messages": REPEATED_MESSAGES_SQL,
}
