"""Reports on channels, campaigns, accounts and the site."""
