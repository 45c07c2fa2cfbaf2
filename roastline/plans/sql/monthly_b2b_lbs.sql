SELECT month_end, lbs FROM monthly_b2b
