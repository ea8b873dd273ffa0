-- The numeric columns of the feature store, as doubles.
SELECT COLUMNS(* EXCLUDE (
           Customer_ID, snapshot_date, label_def, full_name, national_ref, contact_ref, occupation, remarks,
           total_debt, credit_mix, payment_behaviour))::DOUBLE
FROM {{ ref(gold_feature_store) }}
