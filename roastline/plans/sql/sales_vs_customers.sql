SELECT month_end, lbs, customers, elapsed_month FROM series
