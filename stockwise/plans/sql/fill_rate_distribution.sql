-- with: front
WITH v AS (
  SELECT f.scenario, f.fill AS x FROM front_fill f JOIN ranked r USING (scenario, iteration)
  WHERE r.optimal = 1 AND f.fill IS NOT NULL
),
o0 AS (SELECT scenario, x, row_number() OVER (PARTITION BY scenario ORDER BY x) - 1 AS i,
             count(*) OVER (PARTITION BY scenario) AS n FROM v),
o AS (SELECT *, floor((n - 1) * 0.25) AS lo_q1, ceil((n - 1) * 0.25) AS hi_q1, (n - 1) * 0.25 - floor((n - 1) * 0.25) AS fr_q1, floor((n - 1) * 0.5) AS lo_median, ceil((n - 1) * 0.5) AS hi_median, (n - 1) * 0.5 - floor((n - 1) * 0.5) AS fr_median, floor((n - 1) * 0.75) AS lo_q3, ceil((n - 1) * 0.75) AS hi_q3, (n - 1) * 0.75 - floor((n - 1) * 0.75) AS fr_q3 FROM o0),
q AS (
  SELECT scenario, max(n) AS n,
    min(x) FILTER (WHERE i = lo_q1) + (min(x) FILTER (WHERE i = hi_q1) - min(x) FILTER (WHERE i = lo_q1)) * max(fr_q1) AS q1,
    min(x) FILTER (WHERE i = lo_median) + (min(x) FILTER (WHERE i = hi_median) - min(x) FILTER (WHERE i = lo_median)) * max(fr_median) AS median,
    min(x) FILTER (WHERE i = lo_q3) + (min(x) FILTER (WHERE i = hi_q3) - min(x) FILTER (WHERE i = lo_q3)) * max(fr_q3) AS q3
  FROM o GROUP BY scenario
)
SELECT q.scenario, CAST(q.n AS BIGINT) AS n, q.q1, q.median, q.q3,
       min(v.x) FILTER (WHERE v.x >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       max(v.x) FILTER (WHERE v.x <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
       CAST(count(*) FILTER (WHERE v.x < q.q1 - 1.5 * (q.q3 - q.q1) OR v.x > q.q3 + 1.5 * (q.q3 - q.q1)) AS BIGINT) AS outliers
FROM q JOIN v USING (scenario) GROUP BY q.scenario, q.n, q.q1, q.median, q.q3
