-- Each patch's title and hotfix flag.
SELECT entity_id, build_id, patch_title, is_hotfix::INT AS is_hotfix FROM typed_patches
