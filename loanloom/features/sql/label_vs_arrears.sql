-- Labels against the worst stage of the customer's loans.
WITH labelled AS (
    SELECT label_def, label,
           coalesce(arg_max(stage, list_position(
               ['current', 'unknown', 'missed_1', 'missed_2', 'missed_3', 'missed_4_plus'], stage)), 'no_loan')
               AS worst_stage
    FROM {{ ref(label_spine) }}
    LEFT JOIN {{ ref(loan_month_panel) }} USING (Customer_ID, snapshot_date)
    GROUP BY Customer_ID, snapshot_date, label_def, label
)
SELECT label_def, label, worst_stage, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY label_def, label) AS share
FROM labelled
GROUP BY label_def, label, worst_stage
