"""Reports over the hourly and daily fact tables, implemented as DataFrame transformations."""
