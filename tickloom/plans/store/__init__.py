"""Score store maintenance and reporting."""
