"""Reports on revenue, customers, payments and engagement, built on the staging layer."""
