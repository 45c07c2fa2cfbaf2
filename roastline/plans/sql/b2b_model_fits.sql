SELECT m.model, CAST(coalesce(f.n, 0) AS BIGINT) AS n, f.slope, f.intercept, f.mse, f.r2
FROM (VALUES ('customers_on_month'), ('lbs_on_customers')) AS m(model) LEFT JOIN model_fits f USING (model)
