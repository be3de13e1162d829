-- with: scap, ogrid
SELECT c.site, c.period, CAST(coalesce(t.committed, 0) AS BIGINT) AS committed,
       CAST(coalesce(t.setups, 0) AS BIGINT) AS setups,
       c.capacity - coalesce(t.committed, 0) - coalesce(t.setups, 0) * c.setup_loss AS residual,
       c.capacity - coalesce(t.committed, 0) - coalesce(t.setups, 0) * c.setup_loss < 0 AS infeasible
FROM scap c LEFT JOIN (
  SELECT site, period, sum(demand) AS committed, count(*) FILTER (WHERE demand > 0) AS setups
  FROM ogrid WHERE affiliate_type = 0 GROUP BY ALL
) t USING (site, period)
