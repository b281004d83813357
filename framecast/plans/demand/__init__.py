"""Jobs that build the monthly panel and the training table from demand spreadsheets and the line feed."""
