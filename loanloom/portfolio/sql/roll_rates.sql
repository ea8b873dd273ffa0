-- Moves between stages from each month to the next.
SELECT *, loans / sum(loans) OVER (PARTITION BY snapshot_date, from_stage) AS roll_rate
FROM (
    SELECT this.snapshot_date, this.stage AS from_stage, coalesce(later.stage, 'unreported') AS to_stage,
           count(*) AS loans, coalesce(sum(this.balance::DOUBLE), 0) AS total_balance
    FROM {{ ref(loan_month_panel) }} AS this
    LEFT JOIN {{ ref(loan_month_panel) }} AS later
      ON later.loan_id = this.loan_id AND later.snapshot_date = this.snapshot_date + INTERVAL 1 MONTH
    WHERE this.snapshot_date <= DATE '2023-11-01'
    GROUP BY ALL
)
