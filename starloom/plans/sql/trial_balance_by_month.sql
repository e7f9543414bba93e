WITH f AS ({{_journal_fact_rows}}),
m AS (SELECT gl_string, date_trunc('month', posting_date)::DATE AS month,
             CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS period_net
      FROM f GROUP BY ALL),
span AS (SELECT gl_string, min(month) AS first_month FROM m GROUP BY gl_string),
last AS (SELECT date_trunc('month', max(posting_date))::DATE AS last_month FROM f),
cal AS (SELECT s.gl_string, CAST(g.month AS DATE) AS month
        FROM span s, last,
             LATERAL (SELECT unnest(generate_series(s.first_month, last.last_month,
                                                    INTERVAL 1 MONTH)) AS month) g),
filled AS (SELECT cal.gl_string, cal.month, coalesce(m.period_net, 0) AS period_net
           FROM cal LEFT JOIN m ON m.gl_string IS NOT DISTINCT FROM cal.gl_string
                               AND m.month = cal.month)
SELECT gl_string, last_day(month) AS month_end, CAST(period_net AS DECIMAL(38,2)) AS period_net,
       CAST(sum(period_net) OVER (PARTITION BY gl_string ORDER BY month
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(38,2)) AS closing_balance
FROM filled
