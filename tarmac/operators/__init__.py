"""DataFrame -> DataFrame operators: facts, KPIs, ingestion steps, dashboard and analysis."""
