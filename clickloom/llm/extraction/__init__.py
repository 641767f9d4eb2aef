"""Extract the main content of web pages by inferring each host's page template."""
