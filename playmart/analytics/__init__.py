"""Reports on the star schema and the event log: charts, audiences, sessions and engagement."""
