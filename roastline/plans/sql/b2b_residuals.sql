SELECT month_end, lbs, customers, predicted_lbs, residual FROM residuals
