"""The three analyses (personas, email campaigns, churches) and the whole report job."""
