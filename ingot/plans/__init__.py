"""Jobs that read a folder of tables and run the operators end to end."""
