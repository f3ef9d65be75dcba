"""Text preparation for language model training: filtering, deduplication, scoring and formatting.

``README.md`` in this folder describes each operator. Nothing else in the library imports this
package, so it can be left out of an installation.
"""
