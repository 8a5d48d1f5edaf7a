-- uses: load_dim_customer
-- omits: customer_key
FROM load_dim_customer
