"""The airline lakehouse: the tables in each layer and the jobs that build them."""
