"""Column expressions: wikitext rules, entity decoding, distributed scans."""
