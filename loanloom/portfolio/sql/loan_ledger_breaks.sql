-- Loan months that don't follow from the month before.
SELECT *
FROM (
    SELECT this.loan_id, this.snapshot_date,
           this.overdue_amt::DOUBLE AS overdue_amt,
           earlier.overdue_amt::DOUBLE + this.due_amt::DOUBLE - this.paid_amt::DOUBLE AS expected_overdue,
           this.balance::DOUBLE AS balance,
           earlier.balance::DOUBLE - this.paid_amt::DOUBLE AS expected_balance
    FROM {{ ref(loan_month_panel) }} AS this
    JOIN {{ ref(loan_month_panel) }} AS earlier
      ON earlier.loan_id = this.loan_id AND earlier.snapshot_date + INTERVAL 1 MONTH = this.snapshot_date
)
WHERE abs(overdue_amt - expected_overdue) > 1 OR abs(balance - expected_balance) > 1
