"""Sources and sinks: stored sale tables, CSV upload text, CSV files, generated
stand-in journeys and the cleaned CSV export."""
