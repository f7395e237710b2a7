SELECT * FROM account_clusters
