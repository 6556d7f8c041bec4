"""Write web pages to WARC archives and read archives in parallel by byte range."""
