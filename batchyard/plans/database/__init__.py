"""Jobs that read relational tables in parallel and write results back to the database."""
