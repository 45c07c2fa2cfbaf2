SELECT CAST(count(residual) AS BIGINT) AS n, avg(residual) AS mu, stddev_pop(residual) AS sigma FROM residuals
