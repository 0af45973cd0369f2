"""Reference SQL (DuckDB dialect) for the review and Naive Bayes jobs."""

from quarry.functions.text import REVIEW_STOP_WORDS

_STOP = ", ".join("'" + w + "'" for w in sorted(set(REVIEW_STOP_WORDS)))

# DuckDB's lower() maps U+0130 to a plain "i" and ignores the final-sigma rule;
# Unicode default case mapping gives "i" + U+0307 and a final "ς".
def _unicode_lower(expr: str) -> str:
    low = f"lower(replace({expr}, chr(304), 'i' || chr(775)))"
    return (f"CASE WHEN length({expr}) > 1 AND suffix({expr}, chr(931)) "
            f"THEN left({low}, -1) || chr(962) ELSE {low} END")


_CURRENT = """
  cur AS (SELECT review_id, line_no, hotel_id, posted_ts, text FROM reviews
          QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY line_no DESC) = 1)"""

_LINES = """
  lab AS (SELECT line_no, review_id,
                 CASE WHEN veracity IS NOT DISTINCT FROM 'deceptive' THEN 'deceptive' ELSE 'truthful' END AS veracity,
                 CASE WHEN sentiment IS NOT DISTINCT FROM 'negative' THEN 'negative' ELSE 'positive' END AS sentiment
          FROM review_labels)"""

_LATEST = """
  last_lab AS (SELECT * FROM lab QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY line_no DESC) = 1)"""

REVIEW_CURRENT_SQL = f"WITH {_CURRENT} SELECT * FROM cur"

REVIEW_LABEL_LINES_SQL = f"WITH {_LINES} SELECT * FROM lab"

REVIEW_LABEL_CONFLICTS_SQL = f"""WITH {_LINES}
SELECT review_id, count(*) AS n_lines, count(DISTINCT veracity) > 1 AS veracity_conflict,
       count(DISTINCT sentiment) > 1 AS sentiment_conflict
FROM lab GROUP BY review_id HAVING count(*) >= 2"""

LABELLED_REVIEWS_SQL = f"""WITH {_CURRENT}, {_LINES}, {_LATEST}
SELECT cur.review_id, cur.text, last_lab.veracity, last_lab.sentiment
FROM cur JOIN last_lab USING (review_id)"""

REVIEW_TOKENS_SQL = f"""WITH {_CURRENT},
  t AS (SELECT review_id, regexp_extract_all(coalesce(text, ''), '[\\p{{L}}\\p{{N}}_]+') AS toks FROM cur),
  u AS (SELECT review_id, toks, unnest(range(len(toks))) AS i FROM t)
SELECT review_id, CAST(i AS INTEGER) AS pos, toks[i + 1] AS token FROM u"""

CLASS_PRIORS_SQL = f"""WITH {_LINES}
SELECT 'veracity' AS head, 'deceptive' AS label, count_if(veracity = 'deceptive') / count(*) AS prior FROM lab
UNION ALL SELECT 'veracity', 'truthful', count_if(veracity = 'truthful') / count(*) FROM lab
UNION ALL SELECT 'sentiment', 'negative', count_if(sentiment = 'negative') / count(*) FROM lab
UNION ALL SELECT 'sentiment', 'positive', count_if(sentiment = 'positive') / count(*) FROM lab"""

# Training tokens: lower-cased tokens of labelled current texts, stop words removed.
def _train(keep: str = "true") -> str:
    """Training CTEs over the labelled current reviews satisfying ``keep``."""
    return f"""{_CURRENT}, {_LINES}, {_LATEST},
  tr AS (SELECT cur.review_id, cur.text, last_lab.veracity, last_lab.sentiment
         FROM cur JOIN last_lab USING (review_id) WHERE {keep}),
  raw AS (SELECT veracity, sentiment,
                 unnest(regexp_extract_all(coalesce(text, ''), '[\\p{{L}}\\p{{N}}_]+')) AS t FROM tr),
  tok AS (SELECT veracity, sentiment, {_unicode_lower("t")} AS token FROM raw),
  ttok AS (SELECT * FROM tok WHERE token NOT IN ({_STOP})),
  tc AS (SELECT 'veracity' AS head, veracity AS label, token, count(*) AS n FROM ttok GROUP BY 2, 3
         UNION ALL
         SELECT 'sentiment', sentiment, token, count(*) FROM ttok GROUP BY 2, 3),
  classes AS (SELECT * FROM (VALUES ('veracity', 'deceptive'), ('veracity', 'truthful'),
                                    ('sentiment', 'negative'), ('sentiment', 'positive')) AS c(head, label)),
  vs AS (SELECT c.head, c.label, CAST(coalesce(sum(tc.n), 0) AS BIGINT) AS total,
                (SELECT count(DISTINCT token) FROM ttok) AS vocab_size
         FROM classes c LEFT JOIN tc ON tc.head = c.head AND tc.label = c.label GROUP BY 1, 2),
  voc AS (SELECT DISTINCT token FROM ttok),
  lp AS (SELECT vs.head, vs.label, voc.token,
                log2(coalesce(tc.n, 0) + 1) - log2(vs.total + vs.vocab_size) AS log2_p
         FROM vs CROSS JOIN voc
         LEFT JOIN tc ON tc.head = vs.head AND tc.label = vs.label AND tc.token = voc.token)"""


_TRAIN = _train()

TERM_COUNTS_SQL = f"WITH {_TRAIN} SELECT head, label, token, n FROM tc"

VOCABULARY_STATS_SQL = f"WITH {_TRAIN} SELECT * FROM vs"

NB_TRAIN_SQL = f"WITH {_TRAIN} SELECT * FROM lp"

def _scores(docs: str, lower: bool = False, train: str | None = None, prior_lines: str = "lab") -> str:
    """Scores of the documents selected by ``docs`` (columns review_id, text)."""
    token = _unicode_lower("t") if lower else "t"
    priors = CLASS_PRIORS_SQL.replace("WITH " + _LINES, "").strip().replace("FROM lab", f"FROM {prior_lines}")
    return f"""{train or _TRAIN},
  pri AS ({priors}),
  unl AS ({docs}),
  occ0 AS (SELECT review_id, unnest(regexp_extract_all(coalesce(text, ''), '[\\p{{L}}\\p{{N}}_]+')) AS t
           FROM unl),
  occ AS (SELECT review_id, {token} AS token FROM occ0),
  occ_n AS (SELECT review_id, token, count(*) AS c FROM occ GROUP BY 1, 2),
  sums AS (SELECT o.review_id, lp.head, lp.label, sum(o.c * lp.log2_p) AS s
           FROM occ_n o JOIN lp ON lp.token = o.token GROUP BY 1, 2, 3),
  sc AS (SELECT unl.review_id, pri.head, pri.label,
                CASE WHEN pri.prior > 0 THEN log2(pri.prior) END + coalesce(sums.s, 0) AS score
         FROM unl CROSS JOIN pri
         LEFT JOIN sums ON sums.review_id = unl.review_id AND sums.head = pri.head AND sums.label = pri.label),
  wide AS (SELECT review_id,
                  round(max(CASE WHEN label = 'deceptive' THEN score END), 9) AS d,
                  round(max(CASE WHEN label = 'truthful' THEN score END), 9) AS t,
                  round(max(CASE WHEN label = 'negative' THEN score END), 9) AS n,
                  round(max(CASE WHEN label = 'positive' THEN score END), 9) AS p
           FROM sc GROUP BY review_id),
  pred AS (SELECT review_id,
                  CASE WHEN d > t OR (t IS NULL AND d IS NOT NULL) THEN 'deceptive' ELSE 'truthful' END AS veracity,
                  CASE WHEN n > p OR (p IS NULL AND n IS NOT NULL) THEN 'negative' ELSE 'positive' END AS sentiment
           FROM wide)"""


_UNLABELLED = "SELECT * FROM cur WHERE review_id NOT IN (SELECT review_id FROM review_labels)"
_SCORES = _scores(_UNLABELLED)

NB_SCORES_SQL = f"WITH {_SCORES} SELECT * FROM sc"

NB_CLASSIFY_SQL = f"WITH {_SCORES} SELECT review_id, veracity, sentiment FROM pred"

NB_CLASSIFY_LOWERCASE_SQL = f"WITH {_scores(_UNLABELLED, lower=True)} SELECT review_id, veracity, sentiment FROM pred"

HOTEL_REVIEW_SENTIMENT_SQL = f"""WITH {_scores("SELECT * FROM cur")}
SELECT cur.hotel_id, count(*) AS n_reviews, count_if(pred.sentiment = 'negative') AS n_negative,
       count_if(pred.veracity = 'deceptive') AS n_deceptive
FROM cur JOIN pred USING (review_id) GROUP BY cur.hotel_id"""

NB_MODEL_FILE_SQL = f"""WITH {_TRAIN},
  pri AS ({CLASS_PRIORS_SQL.replace("WITH " + _LINES, "").strip()})
SELECT NULL AS token,
       (SELECT prior FROM pri WHERE label = 'deceptive') AS p_deceptive,
       (SELECT prior FROM pri WHERE label = 'truthful') AS p_truthful,
       (SELECT prior FROM pri WHERE label = 'negative') AS p_negative,
       (SELECT prior FROM pri WHERE label = 'positive') AS p_positive
UNION ALL
SELECT token, max(CASE WHEN label = 'deceptive' THEN log2_p END), max(CASE WHEN label = 'truthful' THEN log2_p END),
       max(CASE WHEN label = 'negative' THEN log2_p END), max(CASE WHEN label = 'positive' THEN log2_p END)
FROM lp GROUP BY token"""

TOP_TOKENS_BY_CLASS_SQL = f"""WITH {_TRAIN}
SELECT head, label, CAST(rank AS INTEGER) AS rank, token, n FROM (
  SELECT head, label, token, n, row_number() OVER (PARTITION BY head, label ORDER BY n DESC, token) AS rank
  FROM tc) WHERE rank <= 20"""

NB_CLASS_LINES_STREAM_SQL = f"""WITH {_LINES}
SELECT 'veracity' AS head, veracity AS label, count(*) AS lines FROM lab GROUP BY veracity
UNION ALL
SELECT 'sentiment', sentiment, count(*) FROM lab GROUP BY sentiment"""

# Hold-out: reviews whose current line_no is divisible by 5 are scored by a model
# trained on the other labelled reviews and the label lines of those reviews.
NB_HOLDOUT_ACCURACY_SQL = f"""WITH {_scores(
    "SELECT cur.review_id, cur.text FROM cur JOIN last_lab USING (review_id) WHERE cur.line_no % 5 = 0",
    train=_train("cur.line_no % 5 <> 0"),
    prior_lines="(SELECT * FROM lab WHERE review_id IN (SELECT review_id FROM tr))")},
  truth AS (SELECT cur.review_id, last_lab.veracity AS tv, last_lab.sentiment AS ts
            FROM cur JOIN last_lab USING (review_id) WHERE cur.line_no % 5 = 0),
  j AS (SELECT pred.*, truth.tv, truth.ts FROM pred JOIN truth USING (review_id))
SELECT 'veracity' AS head, count(*) AS n_test, count_if(veracity = tv) AS n_correct,
       count_if(veracity = tv) / count(*) AS accuracy FROM j
UNION ALL
SELECT 'sentiment', count(*), count_if(sentiment = ts), count_if(sentiment = ts) / count(*) FROM j"""
