"""End-to-end plans: the staged graph build and the statistics report."""
