"""Identity resolution: find the accounts and account variants that belong to the same person."""
