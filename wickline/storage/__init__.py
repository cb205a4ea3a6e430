"""Storage for job results: scratch space and Parquet tables on the cluster's shared file system."""
