-- The clickstream feed with its standard id header.
SELECT customerid AS Customer_ID, * EXCLUDE (customerid, received_at) FROM feature_clickstream
