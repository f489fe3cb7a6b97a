WITH RECURSIVE moves AS (
    SELECT b.month_no, a.dpd_bucket AS f, b.dpd_bucket AS t, count(*) AS n
    FROM stg_snapshots a JOIN stg_snapshots b ON a.loan_id = b.loan_id AND b.month_no = a.month_no + 1 GROUP BY ALL
), months AS (
    SELECT DISTINCT month_no, snapshot_month FROM stg_snapshots
), learned AS (
    SELECT s.month_no AS s, m.f, m.t, sum(m.n) / sum(sum(m.n)) OVER (PARTITION BY s.month_no, m.f) AS p
    FROM months s JOIN moves m ON m.month_no BETWEEN s.month_no - 11 AND s.month_no
    WHERE m.f NOT IN ('91+', 'CLOSED') GROUP BY s.month_no, m.f, m.t
), chances AS (
    SELECT * FROM learned
    UNION ALL
    SELECT month_no, b, b, 1.0 FROM months, (VALUES ('0'), ('1-30'), ('31-60'), ('61-90'), ('91+'), ('CLOSED')) v(b)
    WHERE NOT EXISTS (SELECT 1 FROM learned WHERE s = month_no AND f = b)
), walk AS (
    SELECT DISTINCT month_no AS s, dpd_bucket AS start, dpd_bucket AS state, CAST(1 AS DOUBLE) AS share, 0 AS step
    FROM stg_snapshots WHERE dpd_bucket NOT IN ('91+', 'CLOSED')
    UNION ALL
    SELECT w.s, w.start, c.t, sum(w.share * c.p), w.step + 1
    FROM walk w JOIN chances c ON c.s = w.s AND c.f = w.state WHERE w.step < 12 GROUP BY w.s, w.start, c.t, w.step
), expected AS (
    SELECT s, start, coalesce(sum(share) FILTER (WHERE state = '91+'), 0) AS behind, coalesce(sum(share) FILTER (WHERE state = 'CLOSED'), 0) AS closed,
           coalesce(sum(share) FILTER (WHERE state NOT IN ('91+', 'CLOSED')), 0) AS still_open
    FROM walk WHERE step = 12 GROUP BY s, start
), actual AS (
    SELECT month_no AS s, dpd_bucket AS start, count(*) AS loans,
           count(*) FILTER (WHERE EXISTS (SELECT 1 FROM stg_snapshots l WHERE l.loan_id = x.loan_id AND l.dpd_bucket = '91+'
                                          AND l.month_no BETWEEN x.month_no + 1 AND x.month_no + 12)) AS behind
    FROM stg_snapshots x GROUP BY ALL
)
SELECT m.snapshot_month AS start_month, e.start AS from_bucket, a.loans AS loan_count, e.behind, e.closed, e.still_open,
       CASE WHEN (SELECT max(month_no) FROM months) >= e.s + 12 THEN a.behind / a.loans END AS actual_behind_share
FROM expected e JOIN actual a ON a.s = e.s AND a.start = e.start JOIN months m ON m.month_no = e.s
