WITH r AS (SELECT DISTINCT quote, as_of FROM ({{_usable_rates}})),
span AS (SELECT min(posting_date) AS lo, max(posting_date) AS hi FROM journal_lines),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
grid AS (SELECT q.quote, days.day FROM (SELECT DISTINCT quote FROM r) q, days)
SELECT g.quote, g.day,
       CAST(date_diff('day', (SELECT max(as_of) FROM r WHERE r.quote = g.quote AND r.as_of < g.day),
                      g.day) AS INTEGER) AS days_since_last
FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.quote = g.quote AND r.as_of = g.day)
