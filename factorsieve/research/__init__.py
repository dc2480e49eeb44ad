"""Historical analysis of factor performance, earnings seasons and value distributions."""
