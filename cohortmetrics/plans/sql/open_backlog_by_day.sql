-- Every day's known versions stand under a tenant name that begins with the day.
WITH days AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2025-03-02 05:30:00+00', TIMESTAMPTZ '2025-09-30 05:30:00+00', INTERVAL 1 DAY)) AS run_at
), real_tenants AS (SELECT DISTINCT org_id FROM main.order_log WHERE org_id IS NOT NULL),
order_log AS (
  SELECT l.* REPLACE (strftime(run_at, '%Y-%m-%d') || org_id AS org_id) FROM main.order_log l JOIN days ON source_timestamp <= run_at),
status_log AS (
  SELECT l.* REPLACE (strftime(run_at, '%Y-%m-%d') || org_id AS org_id) FROM main.status_log l JOIN days ON source_timestamp <= run_at),
comment_log AS (
  SELECT l.* REPLACE (strftime(run_at, '%Y-%m-%d') || org_id AS org_id) FROM main.comment_log l JOIN days ON source_timestamp <= run_at)
{current_views}
, undecided AS MATERIALIZED (
  SELECT CAST(left(org_id, 10) AS DATE) AS day, substr(org_id, 11) AS org_id, order_id, report_date, price
  FROM priced WHERE row_type IS NULL AND auth_status <> 'cancelled'
), today AS (
  SELECT u.org_id, u.day, count(*) AS open_orders, count_if(b.order_id IS NULL) AS opened,
         count_if(u.day - u.report_date > 30) AS over_30_days, min(u.report_date) AS oldest, sum(u.price) AS value
  FROM undecided u LEFT JOIN undecided b ON b.org_id = u.org_id AND b.order_id = u.order_id AND b.day = u.day - 1
  GROUP BY 1, 2
), gone AS (
  SELECT b.org_id, b.day + 1 AS day, count(*) AS closed
  FROM undecided b LEFT JOIN undecided u ON b.org_id = u.org_id AND b.order_id = u.order_id AND b.day = u.day - 1
  WHERE u.order_id IS NULL GROUP BY 1, 2
)
SELECT t.org_id, CAST(d.run_at AS DATE) AS snapshot_date, coalesce(open_orders, 0) AS open_orders, coalesce(opened, 0)::BIGINT AS opened,
       coalesce(closed, 0) AS closed, coalesce(over_30_days, 0)::BIGINT AS over_30_days, oldest AS oldest_report_date,
       coalesce(value, 0) AS open_value_usd
FROM real_tenants t JOIN days d ON d.run_at > TIMESTAMPTZ '2025-03-03 00:00:00+00'
LEFT JOIN today n ON n.org_id = t.org_id AND n.day = CAST(d.run_at AS DATE)
LEFT JOIN gone g ON g.org_id = t.org_id AND g.day = CAST(d.run_at AS DATE)
