-- December's book moved on twelve times by the observed chances.
WITH RECURSIVE states AS (
    SELECT unnest(['current', 'unknown', 'missed_1', 'missed_2', 'missed_3', 'missed_4_plus', 'unreported']) AS stage
), chances AS (
    SELECT stage AS from_stage, coalesce(to_stage, stage) AS to_stage,
           coalesce(sum(loans) / sum(sum(loans)) OVER (PARTITION BY stage), 1) AS chance
    FROM states
    LEFT JOIN {{ ref(roll_rates) }} ON from_stage = stage
    GROUP BY stage, to_stage
), books AS (
    SELECT 0 AS months_ahead, stage, count(*)::DOUBLE AS expected
    FROM {{ ref(loan_month_panel) }}
    WHERE snapshot_date = DATE '2023-12-01'
    GROUP BY stage
    UNION ALL
    SELECT months_ahead + 1, to_stage, sum(expected * chance)
    FROM books
    JOIN chances ON from_stage = stage
    WHERE months_ahead < 12
    GROUP BY months_ahead, to_stage
)
SELECT months_ahead, stage, coalesce(expected, 0) AS expected_loans
FROM (SELECT unnest(range(1, 13))::INTEGER AS months_ahead, stage FROM states)
LEFT JOIN books USING (months_ahead, stage)
