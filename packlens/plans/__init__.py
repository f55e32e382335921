"""Plans: operators chained into the jobs a data team runs."""
