"""Jobs: specs, runs, reports and the query functions built on the stages."""
