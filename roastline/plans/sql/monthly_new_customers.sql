SELECT month_end, new_customers, customers FROM new_customers
