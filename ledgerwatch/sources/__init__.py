"""Read tables with their declared schemas, stage intermediate results and publish output."""
