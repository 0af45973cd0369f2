"""Reference SQL (DuckDB dialect) for the matrix jobs."""

# Fields of each line, stripped of spaces and tabs, with the parse verdict.
_PARSED = r"""
  s AS (SELECT line_id, matrix, line, string_split(line, ',') AS f FROM matrix_lines),
  t AS (SELECT *, [regexp_replace(x, '^[ \t]+|[ \t]+$', '', 'g') FOR x IN f[1:3]] AS g FROM s),
  p AS (SELECT line_id, matrix, line,
          CASE WHEN line IS NULL OR regexp_full_match(line, '[ \t]*') THEN 'blank'
               WHEN len(f) < 3 THEN 'too_few_fields'
               WHEN NOT (regexp_full_match(g[1], '-?[0-9]+') AND TRY_CAST(g[1] AS BIGINT) IS NOT NULL
                     AND regexp_full_match(g[2], '-?[0-9]+') AND TRY_CAST(g[2] AS BIGINT) IS NOT NULL
                     AND regexp_full_match(g[3], '-?[0-9]+') AND TRY_CAST(g[3] AS BIGINT) IS NOT NULL)
                 THEN 'not_integer' END AS reason,
          g FROM t),
  c AS (SELECT line_id, matrix, CAST(g[1] AS BIGINT) AS i, CAST(g[2] AS BIGINT) AS j,
               CAST(g[3] AS BIGINT) AS v FROM p WHERE reason IS NULL)"""

MATRIX_CELLS_SQL = f"WITH {_PARSED} SELECT * FROM c"

MATRIX_LINE_QUARANTINE_SQL = f"WITH {_PARSED} SELECT line_id, matrix, line, reason FROM p WHERE reason IS NOT NULL"

MATRIX_CANONICAL_SQL = f"""WITH {_PARSED}
SELECT matrix, i, j, CAST(sum(v) AS BIGINT) AS v FROM c GROUP BY matrix, i, j"""

MATRIX_PARTIAL_PRODUCTS_SQL = f"""WITH {_PARSED}
SELECT a.line_id AS a_line_id, b.line_id AS b_line_id, a.i AS i, a.j AS k, b.j AS j, a.v * b.v AS v
FROM c a JOIN c b ON a.matrix = 'A' AND b.matrix = 'B' AND a.j = b.i"""

SPARSE_MATMUL_SQL = f"""WITH {_PARSED}
SELECT a.i AS i, b.j AS j, CAST(sum(a.v * b.v) AS BIGINT) AS v
FROM c a JOIN c b ON a.matrix = 'A' AND b.matrix = 'B' AND a.j = b.i
GROUP BY a.i, b.j"""
