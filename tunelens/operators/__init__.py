"""DataFrame-to-DataFrame jobs over cleaned listens: rankings, KPIs, maps, quality, estimates."""
