"""Reference SQL (DuckDB dialect) for the basket jobs."""

# Distinct basket lines, their stripped fields and the parse status.
_PARSED = """
  d AS (SELECT DISTINCT * FROM basket_lines),
  p AS (SELECT *, [regexp_replace(x, '^ +| +$', '', 'g') FOR x IN string_split(line, ',')] AS f FROM d),
  q AS (SELECT *, CASE WHEN line IS NULL OR regexp_full_match(line, ' *') THEN 'blank'
                       WHEN list_bool_and([regexp_full_match(x, '-?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL
                                           FOR x IN f]) THEN 'valid'
                       ELSE 'invalid' END AS status FROM p),
  v AS (SELECT basket_id, store_id, placed_ts,
               list_sort(list_distinct([CAST(x AS BIGINT) FOR x IN f])) AS items
        FROM q WHERE status = 'valid')"""

BASKET_PARSE_SQL = f"WITH {_PARSED} SELECT * FROM v"

BASKET_QUARANTINE_SQL = f"WITH {_PARSED} SELECT basket_id, store_id, line FROM q WHERE status = 'invalid'"

BASKET_STATS_SQL = f"""WITH {_PARSED}
SELECT CAST(basket_id % 4 AS INTEGER) AS chunk, count(*) AS n, CAST(max(len(items)) AS INTEGER) AS max_len
FROM v GROUP BY 1
UNION ALL
SELECT NULL, count(*), CAST(max(len(items)) AS INTEGER) FROM v"""

BASKET_PAIR_COUNTS_SQL = f"""WITH {_PARSED},
  o AS (SELECT basket_id, unnest(items) AS item FROM v)
SELECT a.item AS item_a, b.item AS item_b, count(*) AS n
FROM o a JOIN o b ON a.basket_id = b.basket_id AND a.item < b.item
GROUP BY 1, 2"""

TOP_PRODUCTS_SQL = f"""WITH {_PARSED},
  o AS (SELECT unnest(items) AS item FROM v),
  c AS (SELECT item, count(*) AS n FROM o GROUP BY item)
SELECT CAST(row_number() OVER (ORDER BY n DESC, item) AS INTEGER) AS rank, item, n
FROM c ORDER BY n DESC, item LIMIT 20"""

BASKET_STREAM_PRODUCT_COUNTS_SQL = f"""WITH {_PARSED},
  o AS (SELECT unnest(items) AS item FROM v)
SELECT item, count(*) AS n FROM o GROUP BY item"""


def _frequent(group: str | None, threshold: str) -> str:
    """Recursive CTE ``fi(g, items, freq)``: itemsets extended one later item per
    level, kept while their basket count within group ``g`` reaches ``threshold``
    (an expression over ``n``, the group's basket count)."""
    g = group or "0"
    return f"""
  vg AS (SELECT *, {g} AS g FROM v),
  ng AS (SELECT g, count(*) AS n FROM vg GROUP BY g),
  occ AS (SELECT g, basket_id, unnest(items) AS item FROM vg),
  fi(g, items, freq) AS (
    SELECT occ.g, [item], count(*) FROM occ JOIN ng USING (g)
    GROUP BY occ.g, item, ng.n HAVING count(*) >= {threshold}
    UNION ALL
    SELECT f.g, list_append(f.items, o.item), count(*)
    FROM fi f JOIN vg ON vg.g = f.g AND list_has_all(vg.items, f.items)
         JOIN occ o ON o.g = f.g AND o.basket_id = vg.basket_id AND o.item > f.items[-1]
         JOIN ng ON ng.g = f.g
    GROUP BY f.g, f.items, o.item, ng.n
    HAVING count(*) >= {threshold})"""


_GLOBAL = _frequent(None, "CAST(0.01 AS DOUBLE) * CAST(ng.n AS DOUBLE)")
_LOCAL = _frequent("CAST(basket_id % 4 AS INTEGER)",
                   "CAST(0.01 AS DOUBLE) * CAST(ng.n AS DOUBLE) * (1 - CAST(1e-9 AS DOUBLE))")

SON_FREQUENT_ITEMSETS_SQL = f"""WITH RECURSIVE {_PARSED}, {_GLOBAL}
SELECT items, CAST(freq AS BIGINT) AS freq, CAST(len(items) AS INTEGER) AS size FROM fi"""

SON_LOCAL_ITEMSETS_SQL = f"""WITH RECURSIVE {_PARSED}, {_LOCAL}
SELECT g AS chunk, items, CAST(freq AS BIGINT) AS freq FROM fi"""

SON_CANDIDATES_SQL = f"""WITH RECURSIVE {_PARSED}, {_LOCAL}
SELECT DISTINCT items FROM fi"""

ITEMSET_CONTAINMENT_SQL = f"""WITH RECURSIVE {_PARSED}, {_LOCAL},
  c AS (SELECT DISTINCT items FROM fi)
SELECT v.basket_id, c.items FROM c JOIN v ON list_has_all(v.items, c.items)"""

ITEMSET_SUPPORT_SQL = f"""WITH RECURSIVE {_PARSED}, {_LOCAL},
  c AS (SELECT DISTINCT items FROM fi)
SELECT c.items, count(*) AS freq FROM c JOIN v ON list_has_all(v.items, c.items) GROUP BY c.items"""

FREQUENT_ITEMSETS_BY_STORE_SQL = f"""WITH RECURSIVE {_PARSED},
  {_frequent("store_id", "greatest(CAST(0.02 AS DOUBLE) * CAST(ng.n AS DOUBLE), CAST(5 AS DOUBLE))").strip()}
SELECT g AS store_id, items, CAST(freq AS BIGINT) AS freq FROM fi"""

_RULES = """
  n AS (SELECT count(*) AS n FROM v),
  m AS MATERIALIZED (SELECT items, freq FROM fi),
  r AS MATERIALIZED (SELECT x.items AS antecedent, y.items AS consequent, CAST(z.freq AS BIGINT) AS freq,
               z.freq / x.freq AS confidence, (z.freq / x.freq) / (y.freq / n.n) AS lift
        FROM m z JOIN m x ON len(x.items) < len(z.items) AND list_has_all(z.items, x.items)
             JOIN m y ON y.items = list_filter(z.items, lambda i: NOT list_contains(x.items, i)), n)"""

BASKET_RULES_SQL = f"WITH RECURSIVE {_PARSED}, {_GLOBAL}, {_RULES} SELECT * FROM r"

BASKET_RECOMMENDATIONS_SQL = f"""WITH RECURSIVE {_PARSED}, {_GLOBAL}, {_RULES},
  a AS (SELECT basket_id, consequent[1] AS item, max(confidence) AS score
        FROM v JOIN r ON len(consequent) = 1 AND list_has_all(items, antecedent) AND NOT list_contains(items, consequent[1])
        GROUP BY 1, 2),
  b AS (SELECT basket_id, CAST(row_number() OVER (PARTITION BY basket_id ORDER BY score DESC, item) AS INTEGER) AS rank,
               item, score FROM a)
SELECT * FROM b WHERE rank <= 5"""

SON_LOCAL_ITEMSETS_BY_SIZE_SQL = f"""WITH RECURSIVE {_PARSED}, {_LOCAL}
SELECT g AS chunk, CAST(len(items) AS INTEGER) AS size, count(*) AS n FROM fi GROUP BY 1, 2"""

PRODUCT_FAMILIES_SQL = f"""WITH RECURSIVE {_PARSED},
  o AS MATERIALIZED (SELECT basket_id, unnest(items) AS item FROM v),
  c AS MATERIALIZED (SELECT item, count(*) AS n FROM o GROUP BY item),
  pairs AS (SELECT a.item AS a, b.item AS b, count(*) AS n FROM o a JOIN o b ON a.basket_id = b.basket_id AND a.item <> b.item GROUP BY 1, 2),
  l AS MATERIALIZED (SELECT a, b FROM pairs p JOIN c ca ON ca.item = a JOIN c cb ON cb.item = b
        WHERE p.n >= CAST(0.01 AS DOUBLE) * (SELECT count(*) FROM v) AND p.n >= CAST(0.5 AS DOUBLE) * greatest(ca.n, cb.n)),
  r(item, other) AS (SELECT a, b FROM l UNION SELECT r.item, l.b FROM r JOIN l ON l.a = r.other),
  f AS (SELECT item, least(item, min(other)) AS family FROM r GROUP BY item)
SELECT item, family, CAST(count(*) OVER (PARTITION BY family) AS INTEGER) AS size FROM f"""
