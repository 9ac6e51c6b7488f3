"""Jobs that modify an environment: the scheduled run, migrations, repairs and file layout."""
