"""ETL jobs that load source data through the landing and staging layers into the star schema."""
